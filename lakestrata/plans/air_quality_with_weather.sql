-- Each air quality reading with the last temperature and wind speed before it at its location.
WITH observations AS ({silver_metric_observations}),
values AS (
    SELECT * FROM observations WHERE dataset = 'weather_sample'
    QUALIFY row_number() OVER (PARTITION BY location_name, metric_name, observed_at
                               ORDER BY loaded_at DESC NULLS LAST, metric_value DESC) = 1
)
SELECT r.record_hash, r.source, r.location_name, r.observed_at, r.metric_name, r.metric_value,
       t.metric_value AS temperature_celsius, t.observed_at AS temperature_observed_at,
       w.metric_value AS wind_speed, w.observed_at AS wind_observed_at
FROM (SELECT * FROM observations WHERE dataset = 'air_quality_sample') r
ASOF LEFT JOIN (SELECT * FROM values WHERE metric_name = 'temperature_celsius') t
    ON r.location_name = t.location_name AND r.observed_at >= t.observed_at
ASOF LEFT JOIN (SELECT * FROM values WHERE metric_name = 'wind_speed') w
    ON r.location_name = w.location_name AND r.observed_at >= w.observed_at
