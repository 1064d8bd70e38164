-- Each day's regions in ascending order of two measures.
-- uses: growth_features
SELECT *, row_number() OVER (PARTITION BY measure, report_date ORDER BY total, region) AS position
FROM (
    SELECT 'confirmed' AS measure, report_date, region, day_of_case, coalesce(sum(confirmed), 0)::BIGINT AS total
    FROM growth_features
    WHERE report_date > DATE '2020-03-01'
    GROUP BY ALL
    UNION ALL
    SELECT 'recovered', report_date, region, day_of_case, coalesce(sum(recovered), 0)::BIGINT
    FROM growth_features
    WHERE report_date > DATE '2020-03-07'
    GROUP BY ALL
)
