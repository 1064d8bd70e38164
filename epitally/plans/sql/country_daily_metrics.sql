-- The country panel.
WITH histories AS (
    SELECT feed_id, unnest(map_entries(json_transform(payload, '"MAP(VARCHAR, JSON)"')), recursive := true)
    FROM country_feeds
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), records AS (
    SELECT key AS name, unnest(value::JSON[]) AS record
    FROM (FROM histories QUALIFY bool_and(json_type(value) = 'ARRAY') OVER (PARTITION BY feed_id))
), dated AS (
    SELECT
        CASE name WHEN 'US' THEN 'United States' WHEN 'Korea,South' THEN 'South Korea' ELSE name END AS country,
        try_cast(regexp_extract(record ->> 'date', '^\d{4}-\d\d?-\d\d?$') AS DATE) AS report_date,
        try_cast(regexp_extract(record -> 'confirmed', '^-?\d+$') AS BIGINT) AS confirmed,
        try_cast(regexp_extract(record -> 'recovered', '^-?\d+$') AS BIGINT) AS recovered,
        try_cast(regexp_extract(record -> 'deaths', '^-?\d+$') AS BIGINT) AS deaths
    FROM records
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY country, report_date
        ORDER BY confirmed DESC NULLS LAST, recovered DESC NULLS LAST, deaths DESC NULLS LAST
    ) AS place
    FROM dated
    WHERE report_date IS NOT NULL
), highest AS (
    SELECT
        country,
        report_date,
        coalesce(first(confirmed ORDER BY place) FILTER (confirmed IS NOT NULL), 0) AS confirmed,
        coalesce(first(recovered ORDER BY place) FILTER (recovered IS NOT NULL), 0) AS recovered,
        coalesce(first(deaths ORDER BY place) FILTER (deaths IS NOT NULL), 0) AS deaths,
        coalesce(first(recovered / nullif(confirmed, 0) ORDER BY place), 0) AS recovery_rate,
        coalesce(first(deaths / nullif(confirmed, 0) ORDER BY place), 0) AS death_rate
    FROM ranked
    GROUP BY ALL
)
SELECT today.*, today.confirmed - coalesce(earlier.confirmed, 0) AS new_cases
FROM highest AS today
LEFT JOIN highest AS earlier ON earlier.country = today.country AND earlier.report_date + 1 = today.report_date
