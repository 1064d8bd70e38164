-- Each day's rise in recoveries against its total, the ratio rounded by integer arithmetic.
-- uses: regional_daily_metrics
SELECT
    report_date,
    sum(new_recovered)::BIGINT AS new_case,
    sum(recovered)::BIGINT AS old_case,
    sign(old_case) * ((200 * sum(new_recovered) + abs(old_case)) // nullif(2 * abs(old_case), 0)) / 100 AS change,
    row_number() OVER (ORDER BY sum(new_recovered), report_date)::INT AS position
FROM regional_daily_metrics
WHERE report_date <= DATE '2020-05-15'
GROUP BY report_date
HAVING new_case > 0
