-- Latest value of each macro series per location.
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
),
observations AS (
    SELECT source, dataset, observed_at, ingestion_date, metric_name, metric_value, location_name, loaded_at,
           record_hash,
           md5(concat_ws('||', source, dataset, metric_name, CAST(observed_at AS VARCHAR),
                         coalesce(location_name, ''))) AS observation_id
    FROM latest
    WHERE metric_name IS NOT NULL AND metric_value IS NOT NULL AND observed_at IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source, metric_name, location_name
                                 ORDER BY observed_at DESC, loaded_at DESC NULLS LAST, metric_value DESC) AS r,
           count(*) OVER (PARTITION BY source, metric_name, location_name) AS observations_count
    FROM observations WHERE dataset = 'macro_indicator_sample'
)
SELECT source, metric_name, location_name, observed_at AS latest_observed_at, metric_value AS latest_value,
       observations_count
FROM ranked WHERE r = 1
