-- Each day's rise in cases against its total, the ratio rounded by integer arithmetic.
-- uses: regional_daily_metrics
SELECT
    report_date,
    sum(new_cases)::BIGINT AS new_case,
    sum(confirmed)::BIGINT AS old_case,
    sign(old_case) * ((200 * sum(new_cases) + abs(old_case)) // nullif(2 * abs(old_case), 0)) / 100 AS change,
    row_number() OVER (ORDER BY sum(new_cases), report_date)::INT AS position
FROM regional_daily_metrics
GROUP BY report_date
HAVING new_case > 0
