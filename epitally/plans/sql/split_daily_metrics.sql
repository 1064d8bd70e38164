-- Daily changes of split counts, counted from zero after a gap.
-- uses: load_report_archive, coordinates
WITH renamed AS (
    SELECT * REPLACE (replace(region, 'Orissa', 'Odisha') AS region)
    FROM load_report_archive
    WHERE is_split AND region IS NOT NULL AND report_date IS NOT NULL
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
        coalesce(first(confirmed_in ORDER BY place) FILTER (confirmed_in IS NOT NULL), 0) AS confirmed_in,
        coalesce(first(confirmed_fn ORDER BY place) FILTER (confirmed_fn IS NOT NULL), 0) AS confirmed_fn,
        coalesce(first(confirmed ORDER BY place) FILTER (confirmed IS NOT NULL), 0) AS confirmed,
        coalesce(first(recovered ORDER BY place) FILTER (recovered IS NOT NULL), 0) AS recovered,
        coalesce(first(deaths ORDER BY place) FILTER (deaths IS NOT NULL), 0) AS deaths
    FROM ranked
    GROUP BY ALL
)
SELECT
    today.*,
    today.confirmed - coalesce(earlier.confirmed, 0) AS new_cases,
    today.recovered - coalesce(earlier.recovered, 0) AS new_recovered,
    today.deaths - coalesce(earlier.deaths, 0) AS new_deaths,
    lat, lon
FROM highest AS today
LEFT JOIN highest AS earlier ON earlier.region = today.region AND earlier.report_date + 1 = today.report_date
LEFT JOIN coordinates ON coordinates.region = today.region
