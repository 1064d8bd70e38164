-- The capacity sheets without their footers.
SELECT row_id, source_id, if(name = 'Telangana', 'Telengana', name) AS region, try_cast(
    regexp_extract(COLUMNS(['primary_centers', 'public_facilities', 'public_beds']), '^ *([+-]?\d+(\.\d+)?) *$', 1)
    AS DOUBLE
)
FROM (
    SELECT *, regexp_replace(replace(region, '&', 'and'), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS name
    FROM hospitals
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY row_id DESC) > 2
)
