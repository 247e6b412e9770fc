-- Daily mart counts against the observations each mart covers.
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
mart AS (
    SELECT 'environment_city_daily' AS mart_name, source, dataset, CAST(sum(observations_count) AS BIGINT) AS mart_count FROM env GROUP BY ALL
    UNION ALL
    SELECT 'earthquake_summary_daily', source, dataset, CAST(sum(events_count) AS BIGINT) FROM quake GROUP BY ALL
    UNION ALL
    SELECT 'macro_indicators_daily', source, dataset, CAST(sum(observations_count) AS BIGINT) FROM macro GROUP BY ALL
), obs AS (
    SELECT 'environment_city_daily' AS mart_name, source, dataset, count(*) AS observations_count FROM observations
    WHERE dataset = 'weather_sample' AND metric_name = 'temperature_celsius' GROUP BY ALL
    UNION ALL
    SELECT 'earthquake_summary_daily', source, dataset, count(*) FROM observations
    WHERE dataset = 'earthquake_sample' AND metric_name = 'magnitude' GROUP BY ALL
    UNION ALL
    SELECT 'macro_indicators_daily', source, dataset, count(*) FROM observations
    WHERE dataset = 'macro_indicator_sample' GROUP BY ALL
)
SELECT coalesce(m.mart_name, o.mart_name) AS mart_name, coalesce(m.source, o.source) AS source,
       coalesce(m.dataset, o.dataset) AS dataset, coalesce(m.mart_count, 0) AS mart_count,
       coalesce(o.observations_count, 0) AS observations_count,
       coalesce(m.mart_count, 0) = coalesce(o.observations_count, 0) AS matches
FROM mart m FULL OUTER JOIN obs o
  ON m.mart_name = o.mart_name AND m.source IS NOT DISTINCT FROM o.source AND m.dataset IS NOT DISTINCT FROM o.dataset
