-- Producer keys seen with more than one (source, dataset).
SELECT record_hash, count(DISTINCT (source, dataset)) AS datasets_count, count(*) AS rows_count
FROM raw_records
WHERE record_hash IS NOT NULL
GROUP BY record_hash
HAVING count(DISTINCT (source, dataset)) > 1
