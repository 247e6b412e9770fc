-- Records delivered in two or more distinct versions.
WITH versions AS (
    SELECT source, dataset, ingestion_date, loaded_at, record_hash, raw_payload, observed_at, metric_name,
           metric_value, location_name, count(*) AS n
    FROM raw_records
    WHERE record_hash IS NOT NULL
    GROUP BY ALL
)
SELECT record_hash, count(*) AS versions_count, CAST(sum(n) AS BIGINT) AS rows_count,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS latest_loaded_at,
       count(DISTINCT metric_value) AS values_count,
       CAST(count(*) FILTER (WHERE metric_value IS NULL) AS BIGINT) AS value_nulls
FROM versions
GROUP BY record_hash
HAVING count(*) >= 2
