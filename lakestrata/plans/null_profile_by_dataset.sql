-- NULL, NaN and empty-text counts per source, dataset and column.
SELECT source, dataset, 'loaded_at' AS column_name, count(*) AS rows_count, CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(0 AS BIGINT) AS empty_count FROM raw_records GROUP BY source, dataset
UNION ALL
SELECT source, dataset, 'record_hash' AS column_name, count(*) AS rows_count, CAST(count(*) FILTER (WHERE record_hash IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(count(*) FILTER (WHERE record_hash = '') AS BIGINT) AS empty_count FROM raw_records GROUP BY source, dataset
UNION ALL
SELECT source, dataset, 'raw_payload' AS column_name, count(*) AS rows_count, CAST(count(*) FILTER (WHERE raw_payload IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(count(*) FILTER (WHERE raw_payload = '') AS BIGINT) AS empty_count FROM raw_records GROUP BY source, dataset
UNION ALL
SELECT source, dataset, 'observed_at' AS column_name, count(*) AS rows_count, CAST(count(*) FILTER (WHERE observed_at IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(0 AS BIGINT) AS empty_count FROM raw_records GROUP BY source, dataset
UNION ALL
SELECT source, dataset, 'metric_name' AS column_name, count(*) AS rows_count, CAST(count(*) FILTER (WHERE metric_name IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(count(*) FILTER (WHERE metric_name = '') AS BIGINT) AS empty_count FROM raw_records GROUP BY source, dataset
UNION ALL
SELECT source, dataset, 'metric_value' AS column_name, count(*) AS rows_count, CAST(count(*) FILTER (WHERE metric_value IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan(metric_value)) AS BIGINT) AS nan_count, CAST(0 AS BIGINT) AS empty_count FROM raw_records GROUP BY source, dataset
UNION ALL
SELECT source, dataset, 'location_name' AS column_name, count(*) AS rows_count, CAST(count(*) FILTER (WHERE location_name IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(count(*) FILTER (WHERE location_name = '') AS BIGINT) AS empty_count FROM raw_records GROUP BY source, dataset
