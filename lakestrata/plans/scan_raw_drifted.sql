-- Both Raw roots as one envelope, aligned by name.
SELECT source, dataset, ingestion_date, loaded_at, record_hash, raw_payload, observed_at, metric_name, metric_value,
       location_name
FROM raw_records
UNION ALL
SELECT source, dataset, CAST(ingestion_date AS DATE), loaded_at, record_hash, raw_payload, observed_at, metric_name,
       CAST(metric_value AS DOUBLE), CAST(NULL AS VARCHAR)
FROM raw_records_legacy
