-- The visitor table with repaired names.
WITH trimmed AS (
    SELECT *, regexp_replace(translate(region, '*_', ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS name
    FROM tourism_raw
), repaired AS (
    SELECT
        row_id,
        replace(if(regexp_full_match(name, '[^ ]( [^ ])*'), replace(name, ' ', ''), name), '&', 'and') AS region,
        dtv18,
        ftv18
    FROM trimmed
    WHERE name <> '' AND coalesce(dtv18, ftv18) IS NOT NULL
)
FROM repaired
UNION ALL
SELECT row_id, 'Ladakh', dtv18, ftv18 FROM repaired WHERE region = 'Jammu and Kashmir'
