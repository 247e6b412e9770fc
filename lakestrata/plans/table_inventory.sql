-- Columns of the seven published tables with each table's row count.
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
columns (layer, table_name, ordinal, column_name, data_type) AS (
    VALUES
    ('silver', 'silver_source_events', 1, 'source', 'string'),
    ('silver', 'silver_source_events', 2, 'dataset', 'string'),
    ('silver', 'silver_source_events', 3, 'ingestion_date', 'date'),
    ('silver', 'silver_source_events', 4, 'loaded_at', 'timestamp_ntz'),
    ('silver', 'silver_source_events', 5, 'record_hash', 'string'),
    ('silver', 'silver_source_events', 6, 'raw_payload', 'string'),
    ('silver', 'silver_source_events', 7, 'observed_at', 'timestamp_ntz'),
    ('silver', 'silver_source_events', 8, 'metric_name', 'string'),
    ('silver', 'silver_source_events', 9, 'metric_value', 'double'),
    ('silver', 'silver_source_events', 10, 'location_name', 'string'),
    ('silver', 'silver_metric_observations', 1, 'source', 'string'),
    ('silver', 'silver_metric_observations', 2, 'dataset', 'string'),
    ('silver', 'silver_metric_observations', 3, 'observed_at', 'timestamp_ntz'),
    ('silver', 'silver_metric_observations', 4, 'ingestion_date', 'date'),
    ('silver', 'silver_metric_observations', 5, 'metric_name', 'string'),
    ('silver', 'silver_metric_observations', 6, 'metric_value', 'double'),
    ('silver', 'silver_metric_observations', 7, 'location_name', 'string'),
    ('silver', 'silver_metric_observations', 8, 'loaded_at', 'timestamp_ntz'),
    ('silver', 'silver_metric_observations', 9, 'record_hash', 'string'),
    ('silver', 'silver_metric_observations', 10, 'observation_id', 'string'),
    ('silver', 'silver_dataset_freshness', 1, 'source', 'string'),
    ('silver', 'silver_dataset_freshness', 2, 'dataset', 'string'),
    ('silver', 'silver_dataset_freshness', 3, 'latest_observed_at', 'timestamp_ntz'),
    ('silver', 'silver_dataset_freshness', 4, 'latest_loaded_at', 'timestamp_ntz'),
    ('silver', 'silver_dataset_freshness', 5, 'first_ingestion_date', 'date'),
    ('silver', 'silver_dataset_freshness', 6, 'latest_ingestion_date', 'date'),
    ('silver', 'silver_dataset_freshness', 7, 'records_count', 'bigint'),
    ('silver', 'silver_dataset_freshness', 8, 'unique_records_count', 'bigint'),
    ('gold', 'gold_environment_city_daily', 1, 'source', 'string'),
    ('gold', 'gold_environment_city_daily', 2, 'dataset', 'string'),
    ('gold', 'gold_environment_city_daily', 3, 'location_name', 'string'),
    ('gold', 'gold_environment_city_daily', 4, 'metric_date', 'date'),
    ('gold', 'gold_environment_city_daily', 5, 'observations_count', 'bigint'),
    ('gold', 'gold_environment_city_daily', 6, 'avg_temperature_celsius', 'double'),
    ('gold', 'gold_environment_city_daily', 7, 'min_temperature_celsius', 'double'),
    ('gold', 'gold_environment_city_daily', 8, 'max_temperature_celsius', 'double'),
    ('gold', 'gold_environment_city_daily', 9, 'latest_loaded_at', 'timestamp_ntz'),
    ('gold', 'gold_environment_city_daily', 10, 'environment_city_daily_id', 'string'),
    ('gold', 'gold_earthquake_summary_daily', 1, 'source', 'string'),
    ('gold', 'gold_earthquake_summary_daily', 2, 'dataset', 'string'),
    ('gold', 'gold_earthquake_summary_daily', 3, 'location_name', 'string'),
    ('gold', 'gold_earthquake_summary_daily', 4, 'event_date', 'date'),
    ('gold', 'gold_earthquake_summary_daily', 5, 'events_count', 'bigint'),
    ('gold', 'gold_earthquake_summary_daily', 6, 'avg_magnitude', 'double'),
    ('gold', 'gold_earthquake_summary_daily', 7, 'max_magnitude', 'double'),
    ('gold', 'gold_earthquake_summary_daily', 8, 'latest_loaded_at', 'timestamp_ntz'),
    ('gold', 'gold_earthquake_summary_daily', 9, 'earthquake_summary_daily_id', 'string'),
    ('gold', 'gold_macro_indicators_daily', 1, 'source', 'string'),
    ('gold', 'gold_macro_indicators_daily', 2, 'dataset', 'string'),
    ('gold', 'gold_macro_indicators_daily', 3, 'location_name', 'string'),
    ('gold', 'gold_macro_indicators_daily', 4, 'metric_date', 'date'),
    ('gold', 'gold_macro_indicators_daily', 5, 'metric_name', 'string'),
    ('gold', 'gold_macro_indicators_daily', 6, 'observations_count', 'bigint'),
    ('gold', 'gold_macro_indicators_daily', 7, 'avg_metric_value', 'double'),
    ('gold', 'gold_macro_indicators_daily', 8, 'latest_loaded_at', 'timestamp_ntz'),
    ('gold', 'gold_macro_indicators_daily', 9, 'macro_indicators_daily_id', 'string'),
    ('gold', 'gold_pipeline_health_daily', 1, 'source', 'string'),
    ('gold', 'gold_pipeline_health_daily', 2, 'dataset', 'string'),
    ('gold', 'gold_pipeline_health_daily', 3, 'health_date', 'date'),
    ('gold', 'gold_pipeline_health_daily', 4, 'first_ingestion_date', 'date'),
    ('gold', 'gold_pipeline_health_daily', 5, 'latest_observed_at', 'timestamp_ntz'),
    ('gold', 'gold_pipeline_health_daily', 6, 'latest_loaded_at', 'timestamp_ntz'),
    ('gold', 'gold_pipeline_health_daily', 7, 'records_count', 'bigint'),
    ('gold', 'gold_pipeline_health_daily', 8, 'unique_records_count', 'bigint'),
    ('gold', 'gold_pipeline_health_daily', 9, 'duplicate_records_count', 'bigint'),
    ('gold', 'gold_pipeline_health_daily', 10, 'pipeline_health_daily_id', 'string')
), counts AS (
    SELECT 'silver_source_events' AS table_name, count(*) AS row_count FROM latest
    UNION ALL SELECT 'silver_metric_observations', count(*) FROM observations
    UNION ALL SELECT 'silver_dataset_freshness', count(*) FROM (SELECT DISTINCT source, dataset FROM latest)
    UNION ALL SELECT 'gold_environment_city_daily', count(*) FROM env
    UNION ALL SELECT 'gold_earthquake_summary_daily', count(*) FROM quake
    UNION ALL SELECT 'gold_macro_indicators_daily', count(*) FROM macro
    UNION ALL SELECT 'gold_pipeline_health_daily', count(*) FROM freshness
)
SELECT c.layer, c.table_name, CAST(c.ordinal AS INTEGER) AS ordinal, c.column_name, c.data_type, n.row_count
FROM columns c JOIN counts n USING (table_name)
