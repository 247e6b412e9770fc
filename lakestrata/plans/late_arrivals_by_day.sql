-- Latest versions per event day with their late loads and greatest delay.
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
)
SELECT source, dataset, CAST(observed_at AS DATE) AS event_date, count(*) AS records_count,
       CAST(count(*) FILTER (WHERE date_diff('microsecond', observed_at, loaded_at) > 86400000000) AS BIGINT) AS late_count,
       max(CAST(floor(date_diff('microsecond', observed_at, loaded_at) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM latest
WHERE observed_at IS NOT NULL AND loaded_at IS NOT NULL
GROUP BY source, dataset, CAST(observed_at AS DATE)
