-- Raw rows and records against surviving Silver rows per source and dataset.
WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY record_hash
            ORDER BY loaded_at DESC NULLS LAST, observed_at DESC NULLS LAST, raw_payload DESC NULLS LAST,
                     metric_value DESC NULLS LAST, metric_name DESC NULLS LAST, location_name DESC NULLS LAST,
                     source DESC NULLS LAST, dataset DESC NULLS LAST, ingestion_date DESC NULLS LAST
        ) AS version_rank
        FROM raw_records
    ) WHERE version_rank = 1
),
raw_side AS (
    SELECT source, dataset, count(*) AS raw_rows, count(DISTINCT record_hash) AS raw_hashes
    FROM raw_records GROUP BY source, dataset
), silver_side AS (
    SELECT source, dataset, count(*) AS silver_rows FROM latest GROUP BY source, dataset
)
SELECT r.source, r.dataset, r.raw_rows, r.raw_hashes, coalesce(s.silver_rows, 0) AS silver_rows
FROM raw_side r LEFT JOIN silver_side s
  ON r.source IS NOT DISTINCT FROM s.source AND r.dataset IS NOT DISTINCT FROM s.dataset
