-- The legacy root cast to the envelope by column name.
SELECT source, dataset, CAST(ingestion_date AS DATE) AS ingestion_date, loaded_at, record_hash, raw_payload,
       observed_at, metric_name, CAST(metric_value AS DOUBLE) AS metric_value, CAST(NULL AS VARCHAR) AS location_name
FROM raw_records_legacy
