-- Every raw record after compaction.
SELECT source, dataset, ingestion_date, loaded_at, record_hash, raw_payload, observed_at, metric_name, metric_value, location_name FROM raw_records
