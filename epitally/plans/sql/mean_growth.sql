-- Mean daily cases per day and mean growth factor per report.
-- uses: growth_features
SELECT sum(daily_case) / count(DISTINCT report_date) AS mean_daily_case, avg(case_growth) AS mean_case_growth
FROM growth_features
