-- Typed rows of the text-feed lines whose every field parses.
WITH lines AS (
    SELECT *,
        nullif(source, '') AS source_t, nullif(dataset, '') AS dataset_t,
        nullif(ingestion_date, '') AS ingestion_date_t, nullif(loaded_at, '') AS loaded_at_t,
        nullif(record_hash, '') AS record_hash_t, nullif(raw_payload, '') AS raw_payload_t,
        nullif(observed_at, '') AS observed_at_t, nullif(metric_name, '') AS metric_name_t,
        nullif(metric_value, '') AS metric_value_t, nullif(location_name, '') AS location_name_t
    FROM raw_text_records
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(ingestion_date_t, '(\d{4})-(\d{1,2})-(\d{1,2})')
             THEN TRY_CAST(regexp_extract(ingestion_date_t, '^(\d{4})', 1) || '-' ||
                           lpad(regexp_extract(ingestion_date_t, '^\d{4}-(\d{1,2})', 1), 2, '0') || '-' ||
                           lpad(regexp_extract(ingestion_date_t, '-(\d{1,2})$', 1), 2, '0') AS DATE) END AS v_ingestion_date,
        CASE WHEN regexp_full_match(loaded_at_t, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|\+00:00)?')
             THEN TRY_CAST(regexp_extract(loaded_at_t, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                           regexp_extract(loaded_at_t, '^.{11}(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1) AS TIMESTAMP) END AS v_loaded_at,
        CASE WHEN regexp_full_match(observed_at_t, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|\+00:00)?')
             THEN TRY_CAST(regexp_extract(observed_at_t, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                           regexp_extract(observed_at_t, '^.{11}(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1) AS TIMESTAMP) END AS v_observed_at,
        CASE WHEN regexp_full_match(trim(metric_value_t), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') OR trim(metric_value_t) = 'NaN'
             THEN TRY_CAST(trim(metric_value_t) AS DOUBLE) END AS v_metric_value
    FROM lines
), checked AS (
    SELECT *,
        list_filter([
            CASE WHEN source_t IS NULL THEN 'source' END,
            CASE WHEN dataset_t IS NULL THEN 'dataset' END,
            CASE WHEN ingestion_date_t IS NULL OR v_ingestion_date IS NULL THEN 'ingestion_date' END,
            CASE WHEN loaded_at_t IS NULL OR v_loaded_at IS NULL THEN 'loaded_at' END,
            CASE WHEN record_hash_t IS NULL THEN 'record_hash' END,
            CASE WHEN raw_payload_t IS NULL THEN 'raw_payload' END,
            CASE WHEN observed_at_t IS NOT NULL AND v_observed_at IS NULL THEN 'observed_at' END,
            CASE WHEN metric_value_t IS NOT NULL AND v_metric_value IS NULL THEN 'metric_value' END
        ], lambda x: x IS NOT NULL) AS failed_columns
    FROM parsed
)
SELECT source_t AS source, dataset_t AS dataset, v_ingestion_date AS ingestion_date, v_loaded_at AS loaded_at, record_hash_t AS record_hash, raw_payload_t AS raw_payload, v_observed_at AS observed_at, metric_name_t AS metric_name, v_metric_value AS metric_value, location_name_t AS location_name
FROM checked WHERE len(failed_columns) = 0
