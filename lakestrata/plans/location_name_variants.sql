-- Location names that normalise (NFC, trimmed, lower-cased) to one name.
WITH spellings AS (
    SELECT location_name, count(*) AS n FROM raw_records WHERE location_name IS NOT NULL GROUP BY location_name
), normal AS (
    SELECT lower(regexp_replace(nfc_normalize(location_name), '^\s+|\s+$', '', 'g')) AS normalized_name, n
    FROM spellings
)
SELECT normalized_name, count(*) AS variants_count, CAST(sum(n) AS BIGINT) AS rows_count
FROM normal
WHERE normalized_name <> ''
GROUP BY normalized_name
HAVING count(*) > 1
