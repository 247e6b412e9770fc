-- Metric-day groups touched by landing day 2025-09-15, including those its versions supersede.
WITH batch AS (
    SELECT * FROM raw_records WHERE ingestion_date = DATE '2025-09-15'
), older AS (
    SELECT * FROM raw_records o
    WHERE ingestion_date < DATE '2025-09-15'
      AND EXISTS (SELECT 1 FROM batch b WHERE b.record_hash IS NOT DISTINCT FROM o.record_hash)
), superseded AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY record_hash
            ORDER BY loaded_at DESC NULLS LAST, observed_at DESC NULLS LAST, raw_payload DESC NULLS LAST,
                     metric_value DESC NULLS LAST, metric_name DESC NULLS LAST, location_name DESC NULLS LAST,
                     source DESC NULLS LAST, dataset DESC NULLS LAST, ingestion_date DESC NULLS LAST
        ) AS version_rank
        FROM older
    ) WHERE version_rank = 1
)
SELECT DISTINCT source, dataset, location_name, metric_name, CAST(observed_at AS DATE) AS metric_date
FROM (SELECT source, dataset, location_name, metric_name, observed_at FROM batch
      UNION ALL
      SELECT source, dataset, location_name, metric_name, observed_at FROM superseded)
WHERE observed_at IS NOT NULL
