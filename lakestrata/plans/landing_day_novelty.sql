-- Rows, records, and first-time versus returning records per Raw partition.
WITH per_day AS (
    SELECT source, dataset, ingestion_date, record_hash, count(*) AS n
    FROM raw_records GROUP BY ALL
), first_day AS (
    SELECT record_hash, min(ingestion_date) AS first_day FROM raw_records GROUP BY record_hash
)
SELECT p.source, p.dataset, p.ingestion_date, CAST(sum(p.n) AS BIGINT) AS rows_count,
       count(p.record_hash) AS records_count,
       CAST(count(*) FILTER (WHERE p.record_hash IS NOT NULL AND p.ingestion_date = f.first_day) AS BIGINT) AS new_records_count,
       CAST(count(*) FILTER (WHERE p.record_hash IS NOT NULL AND p.ingestion_date > f.first_day) AS BIGINT) AS returning_records_count
FROM per_day p LEFT JOIN first_day f ON p.record_hash IS NOT DISTINCT FROM f.record_hash
GROUP BY p.source, p.dataset, p.ingestion_date
