-- Surrogate keys shared by more than one row of a gold mart.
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
env AS (
    SELECT source, dataset, location_name, CAST(observed_at AS DATE) AS metric_date,
           count(*) AS observations_count,
           coalesce(CASE WHEN count(TRY_CAST(metric_value AS DECIMAL(38,9))) = count(metric_value)
                  THEN CAST(sum(TRY_CAST(metric_value AS DECIMAL(38,9))) AS DOUBLE) / count(metric_value) END, avg(metric_value)) AS avg_temperature_celsius,
           min(metric_value) AS min_temperature_celsius,
           max(metric_value) AS max_temperature_celsius,
           max(loaded_at) AS latest_loaded_at
    FROM observations
    WHERE dataset = 'weather_sample' AND metric_name = 'temperature_celsius'
    GROUP BY source, dataset, location_name, CAST(observed_at AS DATE)
),
quake AS (
    SELECT source, dataset, location_name, CAST(observed_at AS DATE) AS event_date,
           count(*) AS events_count,
           coalesce(CASE WHEN count(TRY_CAST(metric_value AS DECIMAL(38,9))) = count(metric_value)
                  THEN CAST(sum(TRY_CAST(metric_value AS DECIMAL(38,9))) AS DOUBLE) / count(metric_value) END, avg(metric_value)) AS avg_magnitude,
           max(metric_value) AS max_magnitude,
           max(loaded_at) AS latest_loaded_at
    FROM observations
    WHERE dataset = 'earthquake_sample' AND metric_name = 'magnitude'
    GROUP BY source, dataset, location_name, CAST(observed_at AS DATE)
),
macro AS (
    SELECT source, dataset, location_name, CAST(observed_at AS DATE) AS metric_date, metric_name,
           count(*) AS observations_count,
           coalesce(CASE WHEN count(TRY_CAST(metric_value AS DECIMAL(38,9))) = count(metric_value)
                  THEN CAST(sum(TRY_CAST(metric_value AS DECIMAL(38,9))) AS DOUBLE) / count(metric_value) END, avg(metric_value)) AS avg_metric_value,
           max(loaded_at) AS latest_loaded_at
    FROM observations
    WHERE dataset = 'macro_indicator_sample'
    GROUP BY source, dataset, location_name, CAST(observed_at AS DATE), metric_name
),
freshness AS (
    SELECT source, dataset, max(ingestion_date) AS latest_ingestion_date
    FROM latest GROUP BY source, dataset
),
keyed AS (
    SELECT 'gold_environment_city_daily' AS table_name,
           md5(concat_ws('||', source, dataset, coalesce(location_name, ''), CAST(metric_date AS VARCHAR))) AS key_value,
           location_name, true AS has_location FROM env
    UNION ALL
    SELECT 'gold_earthquake_summary_daily',
           md5(concat_ws('||', source, dataset, coalesce(location_name, ''), CAST(event_date AS VARCHAR))),
           location_name, true FROM quake
    UNION ALL
    SELECT 'gold_macro_indicators_daily',
           md5(concat_ws('||', source, dataset, metric_name, CAST(metric_date AS VARCHAR))),
           location_name, true FROM macro
    UNION ALL
    SELECT 'gold_pipeline_health_daily',
           md5(concat_ws('||', source, dataset, CAST(latest_ingestion_date AS VARCHAR))),
           NULL, false FROM freshness
)
SELECT table_name, key_value, count(*) AS rows_count,
       count(DISTINCT CASE WHEN has_location THEN coalesce(location_name, '') || CASE WHEN location_name IS NULL THEN '0' ELSE '1' END END) AS locations_count
FROM keyed
GROUP BY table_name, key_value
HAVING count(*) > 1
