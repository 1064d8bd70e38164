-- Each region's error against the four yardstick curves.
-- uses: confirmed_series
WITH steps AS (
    SELECT
        region, confirmed AS y, row_number() OVER series - 1 AS x,
        abs(confirmed - lag(confirmed, 1, 0) OVER series) AS step
    FROM confirmed_series
    WINDOW series AS (PARTITION BY region ORDER BY report_date)
)
SELECT
    region,
    count(*) AS days,
    sqrt(avg((y - (10 + 1000 * x)) ** 2)) AS linear_rmse,
    sqrt(avg((y - (10 + pow(1.18::DOUBLE, x))) ** 2)) AS exponential_rmse,
    sqrt(avg((y - 30000 / (1 + exp(-0.5 * (x - 20)))) ** 2)) AS logistic_rmse,
    sqrt(avg((y - (10 + m * x)) ** 2)) AS mean_slope_rmse,
    CASE least(linear_rmse, exponential_rmse, logistic_rmse, mean_slope_rmse)
        WHEN linear_rmse THEN 'linear'
        WHEN exponential_rmse THEN 'exponential'
        WHEN logistic_rmse THEN 'logistic'
        ELSE 'mean_slope'
    END AS closest
FROM (SELECT *, avg(step) OVER (PARTITION BY region) AS m FROM steps)
GROUP BY region
