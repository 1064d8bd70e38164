-- The panel rows that differ from those of the reports archived before May.
-- uses: regional_daily_metrics
WITH before_may AS (
    SELECT
        region,
        report_date,
        coalesce(first(confirmed ORDER BY place) FILTER (confirmed IS NOT NULL), 0) AS confirmed,
        coalesce(first(recovered ORDER BY place) FILTER (recovered IS NOT NULL), 0) AS recovered,
        coalesce(first(deaths ORDER BY place) FILTER (deaths IS NOT NULL), 0) AS deaths
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY region, report_date
            ORDER BY confirmed DESC NULLS LAST, recovered DESC NULLS LAST, deaths DESC NULLS LAST
        ) AS place
        FROM panel_reports
        WHERE archived_at < TIMESTAMP '2020-05-01'
    )
    GROUP BY ALL
)
SELECT panel.*, CASE WHEN same_day.region IS NULL THEN 'insert' ELSE 'update' END AS action
FROM regional_daily_metrics AS panel
LEFT JOIN before_may AS same_day ON same_day.region = panel.region AND same_day.report_date = panel.report_date
LEFT JOIN before_may AS earlier ON earlier.region = panel.region AND earlier.report_date + 1 = panel.report_date
WHERE same_day.region IS NULL
    OR [same_day.confirmed, same_day.recovered, same_day.deaths] <> [panel.confirmed, panel.recovered, panel.deaths]
    OR coalesce(earlier.confirmed, 0) <> confirmed_prev
    OR coalesce(earlier.recovered, 0) <> recovered_prev
    OR coalesce(earlier.deaths, 0) <> deaths_prev
