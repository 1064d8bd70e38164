-- The frequency of each value of daily new cases.
-- uses: country_daily_metrics
SELECT new_cases, count(*) AS frequency, row_number() OVER (ORDER BY count(*) DESC, new_cases) AS position
FROM country_daily_metrics
GROUP BY new_cases
