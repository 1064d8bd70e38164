-- The highest counts of each region and day over all reports.
SELECT
    region,
    report_date,
    first(confirmed ORDER BY place) FILTER (confirmed IS NOT NULL) AS confirmed,
    first(recovered ORDER BY place) FILTER (recovered IS NOT NULL) AS recovered,
    first(deaths ORDER BY place) FILTER (deaths IS NOT NULL) AS deaths,
    count(*) AS reports
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY region, report_date
        ORDER BY confirmed DESC NULLS LAST, recovered DESC NULLS LAST, deaths DESC NULLS LAST
    ) AS place
    FROM daily_reports
    WHERE region IS NOT NULL AND report_date IS NOT NULL
)
GROUP BY ALL
