-- Raw partitions holding exact repeated rows.
WITH distinct_rows AS (
    SELECT source, dataset, ingestion_date, loaded_at, record_hash, raw_payload, observed_at, metric_name,
           metric_value, location_name, count(*) AS n
    FROM raw_records
    GROUP BY ALL
)
SELECT source, dataset, ingestion_date, CAST(sum(n) AS BIGINT) AS rows_count, count(*) AS distinct_rows_count,
       CAST(sum(n) AS BIGINT) - count(*) AS duplicate_rows_count
FROM distinct_rows
GROUP BY source, dataset, ingestion_date
HAVING sum(n) > count(*)
