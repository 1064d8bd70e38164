-- The density of the daily totals' Pearson III fit at the observed values.
-- uses: national_trend
WITH centred AS (
    SELECT *, avg(confirmed) OVER series AS m, nullif(stddev_pop(confirmed) OVER series, 0) AS s
    FROM national_trend
    WINDOW series AS ()
), shaped AS (
    SELECT *, 4 / nullif(g, 0) ** 2 AS a, nullif(s * g / 2, 0) AS b, (confirmed - m) / b + a AS z
    FROM (SELECT *, avg((confirmed - m) ** 3) OVER () / s ** 3 AS g FROM centred)
), evaluated AS (
    SELECT *, CASE
        WHEN abs(g) < 0.001 THEN exp(-(((confirmed - m) / s) ** 2) / 2) / s / sqrt(2 * pi())
        WHEN z > 0 THEN exp((a - 1) * ln(z) - z - lgamma(a)) / abs(b)
        WHEN z <= 0 THEN 0
    END AS height
    FROM shaped
)
SELECT report_date, confirmed, if(height < 1e-100, 0, height) AS density FROM evaluated
