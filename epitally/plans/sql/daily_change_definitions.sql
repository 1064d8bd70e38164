-- The three definitions of daily new cases, and the weekly change.
-- uses: region_day_totals
SELECT
    today.region, today.report_date, today.confirmed,
    today.confirmed - coalesce(day_ago.confirmed, 0) AS zero_base,
    coalesce(today.confirmed - day_ago.confirmed, 0) AS zero_delta,
    abs(today.confirmed - lag(today.confirmed, 1, 0) OVER series) AS absolute_change,
    today.confirmed - week_ago.confirmed AS weekly_change
FROM region_day_totals AS today
LEFT JOIN region_day_totals AS day_ago
    ON day_ago.region = today.region AND day_ago.report_date + 1 = today.report_date
LEFT JOIN region_day_totals AS week_ago
    ON week_ago.region = today.region AND week_ago.report_date + 7 = today.report_date
WINDOW series AS (PARTITION BY today.region ORDER BY today.report_date)
