-- Daily totals beside the yardstick curves.
-- uses: growth_features
SELECT
    *,
    (10 + 1000 * day_index)::DOUBLE AS linear_curve,
    10 + pow(1.18::DOUBLE, day_index) AS exponential_curve,
    30000 / (1 + exp(-0.5 * (day_index - 20))) AS logistic_curve,
    10 + avg(daily_case) OVER () * day_index AS mean_slope_line
FROM (
    SELECT
        report_date,
        (row_number() OVER (ORDER BY report_date) - 1)::INT AS day_index,
        coalesce(sum(COLUMNS(['confirmed', 'recovered', 'deaths', 'daily_case'])), 0)::BIGINT
    FROM growth_features
    GROUP BY report_date
)
