-- How complete each column of the patient list is.
WITH described AS (
    SELECT column_name, column_type, row_number() OVER ()::INT AS position FROM (DESCRIBE case_list)
), cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM case_list) ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT
    column_name,
    position,
    if(column_type = 'BIGINT', 'bigint', 'string') AS data_type,
    (SELECT count(*) FROM case_list) AS row_count,
    count(cell) AS non_null_count,
    count(*) FILTER (regexp_full_match(cell, '[\t-\r\x{85}\pZ]*')) AS blank_count
FROM described LEFT JOIN cells USING (column_name)
GROUP BY column_name, position, column_type
