-- Hourly mean of each weather metric per source and location.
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
w AS (
    SELECT source, location_name, date_trunc('hour', observed_at) AS observed_hour,
           CASE WHEN metric_name = 'temperature_celsius' THEN metric_value END AS t,
           CASE WHEN metric_name = 'wind_speed' THEN metric_value END AS ws,
           CASE WHEN metric_name = 'precipitation_mm' THEN metric_value END AS pr,
           CASE WHEN metric_name = 'relative_humidity' THEN metric_value END AS rh
    FROM observations
    WHERE dataset = 'weather_sample'
      AND metric_name IN ('temperature_celsius', 'wind_speed', 'precipitation_mm', 'relative_humidity')
)
SELECT source, location_name, observed_hour,
       coalesce(CASE WHEN count(TRY_CAST(t AS DECIMAL(38,9))) = count(t) THEN CAST(sum(TRY_CAST(t AS DECIMAL(38,9))) AS DOUBLE) / count(t) END, avg(t)) AS temperature_celsius,
       coalesce(CASE WHEN count(TRY_CAST(ws AS DECIMAL(38,9))) = count(ws) THEN CAST(sum(TRY_CAST(ws AS DECIMAL(38,9))) AS DOUBLE) / count(ws) END, avg(ws)) AS wind_speed,
       coalesce(CASE WHEN count(TRY_CAST(pr AS DECIMAL(38,9))) = count(pr) THEN CAST(sum(TRY_CAST(pr AS DECIMAL(38,9))) AS DOUBLE) / count(pr) END, avg(pr)) AS precipitation_mm,
       coalesce(CASE WHEN count(TRY_CAST(rh AS DECIMAL(38,9))) = count(rh) THEN CAST(sum(TRY_CAST(rh AS DECIMAL(38,9))) AS DOUBLE) / count(rh) END, avg(rh)) AS relative_humidity,
       count(*) AS observations_count
FROM w
GROUP BY source, location_name, observed_hour
