-- A line and an exponential fitted to each region's positive values.
-- uses: confirmed_series
WITH points AS (
    SELECT
        region,
        confirmed AS y,
        report_date - min(report_date) OVER (PARTITION BY region) AS x,
        ln(confirmed / max(confirmed) OVER (PARTITION BY region)) AS log_share
    FROM confirmed_series
    WHERE confirmed > 0
), lines AS (
    SELECT
        region, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
        max(y) * exp(regr_intercept(log_share, x)) AS start_level, regr_slope(log_share, x) AS rate
    FROM points
    GROUP BY region
    HAVING count(*) >= 3
), errors AS (
    SELECT
        lines.* EXCLUDE (rate),
        exp(rate) AS daily_factor,
        count(*) AS days,
        sqrt(avg((y - intercept - slope * x) ** 2)) AS linear_rmse,
        sqrt(avg((y - start_level * exp(rate * x)) ** 2)) AS exponential_rmse
    FROM points JOIN lines USING (region)
    GROUP BY ALL
)
SELECT
    region,
    days,
    if(abs(COLUMNS(* EXCLUDE (region, days))) < 1e-6, 0, COLUMNS(* EXCLUDE (region, days))),
    if(linear_rmse - exponential_rmse > 1e-6, 'exponential', 'linear') AS better
FROM errors
