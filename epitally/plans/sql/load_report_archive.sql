-- The accepted records of all report files, typed.
WITH files AS (
    SELECT
        file_id,
        list_filter(
            regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'), lambda line: line <> ''
        ) AS lines
    FROM report_files
    WHERE NOT starts_with(file_name, '.')
), well_formed AS (
    SELECT file_id, line_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda f: nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) AS fields
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
), aligned AS (
    SELECT
        file_id,
        head.fields AS header,
        body.fields[1 + len(body.fields) - len(head.fields):] AS cells,
        cells[list_position(header, 'report_date')] AS day_text,
        '^(\d{1,18})(\.0)?$' AS count_shape
    FROM well_formed AS head JOIN well_formed AS body USING (file_id)
    WHERE head.line_no = 1 AND body.line_no > 1
        AND list_has_all(head.fields, ['State/UT', 'report_date'])
        AND len(body.fields) - len(head.fields) IN (0, 1)
)
SELECT
    file_id,
    list_contains(header, 'Confirmed_IN') AS is_split,
    cells[list_position(header, 'State/UT')] AS region,
    CASE
        WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d') THEN try_cast(day_text AS DATE)
        WHEN regexp_full_match(day_text, '\d\d/\d\d/\d\d')
            THEN try_strptime(day_text[:6] || '20' || day_text[7:], '%d/%m/%Y')::DATE
    END AS report_date,
    try_cast(regexp_extract(cells[list_position(header, 'Confirmed_IN')], count_shape, 1) AS BIGINT) AS confirmed_in,
    try_cast(regexp_extract(cells[list_position(header, 'Confirmed_FN')], count_shape, 1) AS BIGINT) AS confirmed_fn,
    CASE
        WHEN is_split THEN confirmed_in + confirmed_fn
        ELSE try_cast(regexp_extract(cells[list_position(header, 'Confirmed')], count_shape, 1) AS BIGINT)
    END AS confirmed,
    try_cast(regexp_extract(cells[list_position(header, 'Recovered')], count_shape, 1) AS BIGINT) AS recovered,
    try_cast(regexp_extract(
        cells[coalesce(list_position(header, 'Deaths'), list_position(header, 'Death'))], count_shape, 1
    ) AS BIGINT) AS deaths
FROM aligned
