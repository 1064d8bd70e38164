-- Daily changes of split counts, 0 where either day is unknown.
-- uses: load_report_archive, coordinates
WITH renamed AS (
    SELECT * REPLACE (CASE region
        WHEN 'Union Territory of Chandigarh' THEN 'Punjab'
        WHEN 'Union Territory of Jammu and Kashmir' THEN 'Jammu and Kashmir'
        WHEN 'Union Territory of Ladakh' THEN 'Ladakh'
        WHEN 'Odisha' THEN 'Orissa'
        ELSE region
    END AS region)
    FROM load_report_archive
    WHERE is_split AND NOT regexp_matches(region, '[0-9]') AND report_date IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY region, report_date
        ORDER BY confirmed DESC NULLS LAST,
            confirmed_in DESC NULLS LAST,
            confirmed_fn DESC NULLS LAST,
            recovered DESC NULLS LAST,
            deaths DESC NULLS LAST
    ) AS place
    FROM renamed
), highest AS (
    SELECT
        region,
        report_date,
        first(confirmed_in ORDER BY place) FILTER (confirmed_in IS NOT NULL) AS confirmed_in,
        first(confirmed_fn ORDER BY place) FILTER (confirmed_fn IS NOT NULL) AS confirmed_fn,
        first(confirmed ORDER BY place) FILTER (confirmed IS NOT NULL) AS confirmed,
        first(recovered ORDER BY place) FILTER (recovered IS NOT NULL) AS recovered,
        first(deaths ORDER BY place) FILTER (deaths IS NOT NULL) AS deaths
    FROM ranked
    GROUP BY ALL
)
SELECT
    today.region,
    today.report_date,
    coalesce(today.confirmed_in, 0) AS confirmed_in,
    coalesce(today.confirmed_fn, 0) AS confirmed_fn,
    coalesce(today.confirmed, 0) AS confirmed,
    coalesce(today.recovered, 0) AS recovered,
    coalesce(today.deaths, 0) AS deaths,
    coalesce(today.confirmed - earlier.confirmed, 0) AS new_cases,
    coalesce(today.recovered - earlier.recovered, 0) AS new_recovered,
    coalesce(today.deaths - earlier.deaths, 0) AS new_deaths,
    lat, lon
FROM highest AS today
LEFT JOIN highest AS earlier ON earlier.region = today.region AND earlier.report_date + 1 = today.report_date
LEFT JOIN coordinates ON coordinates.region = today.region
