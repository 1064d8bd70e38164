-- Each count's first known value among a region's ranked reports of a day.
-- uses: panel_reports
SELECT
    report_date,
    region,
    coalesce(first(confirmed ORDER BY place) FILTER (confirmed IS NOT NULL), 0) AS confirmed,
    coalesce(first(recovered ORDER BY place) FILTER (recovered IS NOT NULL), 0) AS recovered,
    coalesce(first(deaths ORDER BY place) FILTER (deaths IS NOT NULL), 0) AS deaths
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY region, report_date
        ORDER BY confirmed DESC NULLS LAST, recovered DESC NULLS LAST, deaths DESC NULLS LAST
    ) AS place
    FROM panel_reports
)
GROUP BY ALL
