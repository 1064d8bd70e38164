-- The daily totals by month number.
-- uses: national_trend
SELECT
    month(report_date)::INT AS month_no,
    count(*) AS days,
    sum(COLUMNS(['confirmed', 'recovered', 'deaths', 'daily_case']))::BIGINT
FROM national_trend
GROUP BY month_no
