-- Each region's fitted Pearson III density at fixed points, and a given one at its values.
-- uses: confirmed_series
WITH fits AS (
    SELECT region, m, s, avg((confirmed - m) ** 3) / s ** 3 AS g
    FROM confirmed_series
    JOIN (SELECT region, avg(confirmed) AS m, nullif(stddev_pop(confirmed), 0) AS s FROM confirmed_series GROUP BY ALL)
    USING (region)
    GROUP BY region, m, s
), points AS (
    SELECT region, 'fitted' AS curve, unnest(range(0, 101, 10)) AS x, m, s, g FROM fits
    UNION ALL SELECT DISTINCT region, 'given', confirmed, 923.5406763153179, 1, 2.96689285472791 FROM confirmed_series
), evaluated AS (
    SELECT *, 4 / nullif(g, 0) ** 2 AS a, nullif(s * g / 2, 0) AS b, (x - m) / b + a AS z, CASE
        WHEN abs(g) < 0.001 THEN exp(-(((x - m) / s) ** 2) / 2) / s / sqrt(2 * pi())
        WHEN z > 1e-6 THEN exp((a - 1) * ln(z) - z - lgamma(a)) / abs(b)
        WHEN z <= 1e-6 THEN 0
    END AS height
    FROM points
)
SELECT region, curve, x, if(height < 1e-100, 0, height) AS density FROM evaluated
