-- The result of every declared rule, on the models computed from raw_records.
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
freshness AS (
    SELECT source, dataset, max(observed_at) AS latest_observed_at, max(loaded_at) AS latest_loaded_at,
           min(ingestion_date) AS first_ingestion_date, max(ingestion_date) AS latest_ingestion_date,
           count(*) AS records_count, count(DISTINCT record_hash) AS unique_records_count
    FROM latest
    GROUP BY source, dataset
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
gold_env AS (SELECT *, md5(concat_ws('||', source, dataset, coalesce(location_name, ''), CAST(metric_date AS VARCHAR))) AS environment_city_daily_id FROM env),
gold_quake AS (SELECT *, md5(concat_ws('||', source, dataset, coalesce(location_name, ''), CAST(event_date AS VARCHAR))) AS earthquake_summary_daily_id FROM quake),
gold_macro AS (SELECT *, md5(concat_ws('||', source, dataset, metric_name, CAST(metric_date AS VARCHAR))) AS macro_indicators_daily_id FROM macro),
gold_health AS (SELECT source, dataset, latest_ingestion_date AS health_date, first_ingestion_date, latest_observed_at, latest_loaded_at, records_count, unique_records_count, records_count - unique_records_count AS duplicate_records_count, md5(concat_ws('||', source, dataset, CAST(latest_ingestion_date AS VARCHAR))) AS pipeline_health_daily_id FROM freshness),
counts AS (
    SELECT 'generic_raw_contract' AS table_name, 'dataset' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE dataset IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'generic_raw_contract' AS table_name, 'ingestion_date' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE ingestion_date IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'generic_raw_contract' AS table_name, 'loaded_at' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'generic_raw_contract' AS table_name, 'metric_name' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE metric_name IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'generic_raw_contract' AS table_name, 'metric_value' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE metric_value IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'generic_raw_contract' AS table_name, 'observed_at' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE observed_at IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'generic_raw_contract' AS table_name, 'raw_payload' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE raw_payload IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'generic_raw_contract' AS table_name, 'record_hash' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE record_hash IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'generic_raw_contract', 'record_hash', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT record_hash FROM latest WHERE record_hash IS NOT NULL GROUP BY record_hash HAVING count(*) > 1)
    UNION ALL
    SELECT 'generic_raw_contract' AS table_name, 'source' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE source IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'gold_earthquake_summary_daily' AS table_name, 'dataset' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE dataset IS NULL) AS BIGINT) AS failures FROM gold_quake
    UNION ALL
    SELECT 'gold_earthquake_summary_daily' AS table_name, 'earthquake_summary_daily_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE earthquake_summary_daily_id IS NULL) AS BIGINT) AS failures FROM gold_quake
    UNION ALL
    SELECT 'gold_earthquake_summary_daily', 'earthquake_summary_daily_id', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT earthquake_summary_daily_id FROM gold_quake WHERE earthquake_summary_daily_id IS NOT NULL GROUP BY earthquake_summary_daily_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'gold_earthquake_summary_daily' AS table_name, 'event_date' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE event_date IS NULL) AS BIGINT) AS failures FROM gold_quake
    UNION ALL
    SELECT 'gold_earthquake_summary_daily' AS table_name, 'events_count' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE events_count IS NULL) AS BIGINT) AS failures FROM gold_quake
    UNION ALL
    SELECT 'gold_earthquake_summary_daily' AS table_name, 'source' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE source IS NULL) AS BIGINT) AS failures FROM gold_quake
    UNION ALL
    SELECT 'gold_environment_city_daily' AS table_name, 'dataset' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE dataset IS NULL) AS BIGINT) AS failures FROM gold_env
    UNION ALL
    SELECT 'gold_environment_city_daily' AS table_name, 'environment_city_daily_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE environment_city_daily_id IS NULL) AS BIGINT) AS failures FROM gold_env
    UNION ALL
    SELECT 'gold_environment_city_daily', 'environment_city_daily_id', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT environment_city_daily_id FROM gold_env WHERE environment_city_daily_id IS NOT NULL GROUP BY environment_city_daily_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'gold_environment_city_daily' AS table_name, 'metric_date' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE metric_date IS NULL) AS BIGINT) AS failures FROM gold_env
    UNION ALL
    SELECT 'gold_environment_city_daily' AS table_name, 'observations_count' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE observations_count IS NULL) AS BIGINT) AS failures FROM gold_env
    UNION ALL
    SELECT 'gold_environment_city_daily' AS table_name, 'source' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE source IS NULL) AS BIGINT) AS failures FROM gold_env
    UNION ALL
    SELECT 'gold_macro_indicators_daily' AS table_name, 'dataset' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE dataset IS NULL) AS BIGINT) AS failures FROM gold_macro
    UNION ALL
    SELECT 'gold_macro_indicators_daily' AS table_name, 'macro_indicators_daily_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE macro_indicators_daily_id IS NULL) AS BIGINT) AS failures FROM gold_macro
    UNION ALL
    SELECT 'gold_macro_indicators_daily', 'macro_indicators_daily_id', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT macro_indicators_daily_id FROM gold_macro WHERE macro_indicators_daily_id IS NOT NULL GROUP BY macro_indicators_daily_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'gold_macro_indicators_daily' AS table_name, 'metric_date' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE metric_date IS NULL) AS BIGINT) AS failures FROM gold_macro
    UNION ALL
    SELECT 'gold_macro_indicators_daily' AS table_name, 'metric_name' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE metric_name IS NULL) AS BIGINT) AS failures FROM gold_macro
    UNION ALL
    SELECT 'gold_macro_indicators_daily' AS table_name, 'source' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE source IS NULL) AS BIGINT) AS failures FROM gold_macro
    UNION ALL
    SELECT 'gold_pipeline_health_daily' AS table_name, 'dataset' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE dataset IS NULL) AS BIGINT) AS failures FROM gold_health
    UNION ALL
    SELECT 'gold_pipeline_health_daily' AS table_name, 'health_date' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE health_date IS NULL) AS BIGINT) AS failures FROM gold_health
    UNION ALL
    SELECT 'gold_pipeline_health_daily' AS table_name, 'pipeline_health_daily_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE pipeline_health_daily_id IS NULL) AS BIGINT) AS failures FROM gold_health
    UNION ALL
    SELECT 'gold_pipeline_health_daily', 'pipeline_health_daily_id', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT pipeline_health_daily_id FROM gold_health WHERE pipeline_health_daily_id IS NOT NULL GROUP BY pipeline_health_daily_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'gold_pipeline_health_daily' AS table_name, 'records_count' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE records_count IS NULL) AS BIGINT) AS failures FROM gold_health
    UNION ALL
    SELECT 'gold_pipeline_health_daily' AS table_name, 'source' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE source IS NULL) AS BIGINT) AS failures FROM gold_health
    UNION ALL
    SELECT 'silver_dataset_freshness' AS table_name, 'dataset' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE dataset IS NULL) AS BIGINT) AS failures FROM freshness
    UNION ALL
    SELECT 'silver_dataset_freshness' AS table_name, 'latest_loaded_at' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE latest_loaded_at IS NULL) AS BIGINT) AS failures FROM freshness
    UNION ALL
    SELECT 'silver_dataset_freshness' AS table_name, 'latest_observed_at' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE latest_observed_at IS NULL) AS BIGINT) AS failures FROM freshness
    UNION ALL
    SELECT 'silver_dataset_freshness' AS table_name, 'records_count' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE records_count IS NULL) AS BIGINT) AS failures FROM freshness
    UNION ALL
    SELECT 'silver_dataset_freshness' AS table_name, 'source' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE source IS NULL) AS BIGINT) AS failures FROM freshness
    UNION ALL
    SELECT 'silver_dataset_freshness' AS table_name, 'unique_records_count' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE unique_records_count IS NULL) AS BIGINT) AS failures FROM freshness
    UNION ALL
    SELECT 'silver_metric_observations' AS table_name, 'dataset' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE dataset IS NULL) AS BIGINT) AS failures FROM observations
    UNION ALL
    SELECT 'silver_metric_observations' AS table_name, 'metric_name' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE metric_name IS NULL) AS BIGINT) AS failures FROM observations
    UNION ALL
    SELECT 'silver_metric_observations' AS table_name, 'metric_value' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE metric_value IS NULL) AS BIGINT) AS failures FROM observations
    UNION ALL
    SELECT 'silver_metric_observations' AS table_name, 'observation_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE observation_id IS NULL) AS BIGINT) AS failures FROM observations
    UNION ALL
    SELECT 'silver_metric_observations', 'observation_id', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT observation_id FROM observations WHERE observation_id IS NOT NULL GROUP BY observation_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'silver_metric_observations' AS table_name, 'observed_at' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE observed_at IS NULL) AS BIGINT) AS failures FROM observations
    UNION ALL
    SELECT 'silver_metric_observations' AS table_name, 'record_hash' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE record_hash IS NULL) AS BIGINT) AS failures FROM observations
    UNION ALL
    SELECT 'silver_metric_observations' AS table_name, 'source' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE source IS NULL) AS BIGINT) AS failures FROM observations
    UNION ALL
    SELECT 'silver_source_events' AS table_name, 'dataset' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE dataset IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'silver_source_events' AS table_name, 'ingestion_date' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE ingestion_date IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'silver_source_events' AS table_name, 'loaded_at' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'silver_source_events' AS table_name, 'metric_name' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE metric_name IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'silver_source_events' AS table_name, 'metric_value' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE metric_value IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'silver_source_events' AS table_name, 'observed_at' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE observed_at IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'silver_source_events' AS table_name, 'raw_payload' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE raw_payload IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'silver_source_events' AS table_name, 'record_hash' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE record_hash IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'silver_source_events', 'record_hash', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT record_hash FROM latest WHERE record_hash IS NOT NULL GROUP BY record_hash HAVING count(*) > 1)
    UNION ALL
    SELECT 'silver_source_events' AS table_name, 'source' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE source IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'stg_raw_source_events' AS table_name, 'dataset' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE dataset IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'stg_raw_source_events' AS table_name, 'ingestion_date' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE ingestion_date IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'stg_raw_source_events' AS table_name, 'loaded_at' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'stg_raw_source_events' AS table_name, 'metric_name' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE metric_name IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'stg_raw_source_events' AS table_name, 'metric_value' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE metric_value IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'stg_raw_source_events' AS table_name, 'observed_at' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE observed_at IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'stg_raw_source_events' AS table_name, 'raw_payload' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE raw_payload IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'stg_raw_source_events' AS table_name, 'record_hash' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE record_hash IS NULL) AS BIGINT) AS failures FROM latest
    UNION ALL
    SELECT 'stg_raw_source_events', 'record_hash', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT record_hash FROM latest WHERE record_hash IS NOT NULL GROUP BY record_hash HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_raw_source_events' AS table_name, 'source' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE source IS NULL) AS BIGINT) AS failures FROM latest
),
results AS (
    SELECT r.rule_id, r.layer, r.table_name, r.column_name, r.rule, coalesce(c.failures, 0) AS failures,
           coalesce(c.failures, 0) = 0 AS passed
    FROM quality_rules r LEFT JOIN counts c USING (table_name, column_name, rule)
)
SELECT * FROM results
