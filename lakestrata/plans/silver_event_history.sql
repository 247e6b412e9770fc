-- Versions of each record with the landing days on which they were the latest.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY record_hash
        ORDER BY loaded_at NULLS FIRST, observed_at NULLS FIRST, raw_payload NULLS FIRST, metric_value NULLS FIRST,
                 metric_name NULLS FIRST, location_name NULLS FIRST, source NULLS FIRST, dataset NULLS FIRST, ingestion_date
    ) AS place
    FROM (SELECT DISTINCT * FROM raw_records)
), held AS (
    SELECT *, max(place) OVER (PARTITION BY record_hash ORDER BY ingestion_date) AS latest_place FROM ranked
)
SELECT * EXCLUDE (place, latest_place), ingestion_date AS valid_from,
       lead(ingestion_date) OVER (PARTITION BY record_hash ORDER BY ingestion_date) AS valid_to
FROM held WHERE place = latest_place
