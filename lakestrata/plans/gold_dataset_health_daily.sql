-- Health snapshot per source and dataset.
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
freshness AS (
    SELECT source, dataset, max(observed_at) AS latest_observed_at, max(loaded_at) AS latest_loaded_at,
           min(ingestion_date) AS first_ingestion_date, max(ingestion_date) AS latest_ingestion_date,
           count(*) AS records_count, count(DISTINCT record_hash) AS unique_records_count
    FROM latest
    GROUP BY source, dataset
)
SELECT source, dataset, latest_ingestion_date AS health_date, first_ingestion_date, latest_observed_at, latest_loaded_at, records_count, unique_records_count, records_count - unique_records_count AS duplicate_records_count, md5(concat_ws('||', source, dataset, CAST(latest_ingestion_date AS VARCHAR))) AS pipeline_health_daily_id FROM freshness
