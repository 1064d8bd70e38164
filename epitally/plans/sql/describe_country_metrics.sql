-- Summary statistics of each numeric column.
-- uses: country_daily_metrics
SELECT
    column_name,
    count(x) AS value_count,
    avg(x) AS mean,
    stddev_samp(x) AS std,
    min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3,
    max(x) AS maximum
FROM (FROM country_daily_metrics UNION ALL BY NAME SELECT NULL AS confirmed)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    confirmed, recovered, deaths, recovery_rate, death_rate, new_cases
))
GROUP BY ALL
