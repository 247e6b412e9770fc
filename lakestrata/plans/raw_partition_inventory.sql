-- Row counts, distinct records and time ranges per Raw partition.
SELECT source, dataset, ingestion_date, count(*) AS rows_count, count(DISTINCT record_hash) AS distinct_hashes_count,
       min(observed_at) AS min_observed_at, max(observed_at) AS max_observed_at, max(loaded_at) AS max_loaded_at
FROM raw_records
GROUP BY source, dataset, ingestion_date
