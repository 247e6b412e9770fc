-- Hourly weather means of each city without holes; gaps of up to six hours lie on a straight line.
WITH measured AS (
    SELECT source, lower(regexp_replace(nfc_normalize(location_name), '^\s+|\s+$', '', 'g')) AS city, metric_name,
           date_trunc('hour', observed_at) AS hour, avg(metric_value) AS value
    FROM ({silver_metric_observations})
    WHERE dataset = 'weather_sample' AND NOT isnan(metric_value)
      AND metric_name IN ('temperature_celsius', 'wind_speed', 'precipitation_mm', 'relative_humidity')
    GROUP BY ALL HAVING city <> ''
), hours AS (
    SELECT source, city, metric_name, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS hour
    FROM (SELECT source, city, metric_name, min(hour) AS first_hour, max(hour) AS last_hour FROM measured GROUP BY ALL)
), joined AS (
    SELECT h.*, b.hour AS before, b.value AS before_value, a.hour AS after, a.value AS after_value
    FROM hours h
    ASOF JOIN measured b ON h.source = b.source AND h.city = b.city AND h.metric_name = b.metric_name AND h.hour >= b.hour
    ASOF JOIN measured a ON h.source = a.source AND h.city = a.city AND h.metric_name = a.metric_name AND h.hour <= a.hour
)
SELECT source, city, metric_name, hour AS observed_hour,
       CASE WHEN before = after THEN before_value
            WHEN date_diff('hour', before, after) <= 7
            THEN before_value + (after_value - before_value) * date_diff('hour', before, hour) / date_diff('hour', before, after)
       END AS metric_value,
       CASE WHEN before = after THEN 'measured' WHEN date_diff('hour', before, after) <= 7 THEN 'filled' ELSE 'missing' END AS status
FROM joined
