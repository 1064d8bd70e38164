-- The interpolated deciles of each region's series.
-- uses: confirmed_series
SELECT
    region,
    unnest(range(0, 101, 10))::INT AS "percent",
    unnest(quantile_cont(confirmed, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])) AS cutoff
FROM confirmed_series
GROUP BY region
