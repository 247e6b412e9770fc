-- Latest versions whose payload number disagrees with metric_value.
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
obj AS (
    SELECT *, '$."' || metric_name || '"' AS named_path
    FROM (SELECT *, CASE WHEN json_valid(raw_payload) AND json_type(raw_payload) = 'OBJECT' THEN raw_payload END AS p FROM latest WHERE metric_name IS NOT NULL)
    WHERE p IS NOT NULL
), valued AS (
    SELECT record_hash, source, dataset, metric_name, metric_value,
           CASE WHEN json_type(p, named_path) IS NOT NULL
                THEN CASE WHEN json_type(p, named_path) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(p, named_path) AS DOUBLE) END
                ELSE CASE WHEN json_type(p, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(p, '$.value') AS DOUBLE) END
           END AS payload_value
    FROM obj
)
SELECT * FROM valued
WHERE (payload_value IS NULL) <> (metric_value IS NULL)
   OR (payload_value IS NOT NULL AND metric_value IS NOT NULL
       AND (payload_value <> metric_value OR isnan(payload_value) OR isnan(metric_value)))
