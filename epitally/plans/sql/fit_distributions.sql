-- Closed-form fits of nine families, each as a list of shape1, shape2, loc and scale.
-- uses: confirmed_series
WITH moments AS (
    SELECT
        region,
        min(confirmed)::DOUBLE AS low,
        nullif(max(confirmed) - low, 0) AS r,
        avg(confirmed) AS m,
        nullif(stddev_pop(confirmed), 0) AS s,
        avg(deviation ** 3) / s ** 3 AS skew,
        if(abs(skew) < 0.001, 0, skew) AS g,
        if(g > 0, g, NULL) AS p,
        (m - low) / r AS u,
        u * (1 - u) * (r / s) ** 2 - 1 AS k,
        2 * sinh(asinh(p / 2) / 3) AS t
    FROM (SELECT *, confirmed - avg(confirmed) OVER (PARTITION BY region) AS deviation FROM confirmed_series)
    GROUP BY region
), fits (region, family, method, defined, fit) AS (
    SELECT region, 'norm', 'likelihood', s > 0, [NULL, NULL, m, s] FROM moments
    UNION ALL SELECT region, 'expon', 'likelihood', s > 0, [NULL, NULL, low, m - low] FROM moments
    UNION ALL SELECT region, 'uniform', 'likelihood', s > 0, [NULL, NULL, low, r] FROM moments
    UNION ALL SELECT region, 'pearson3', 'moments', s > 0, [g, NULL, m, s] FROM moments
    UNION ALL SELECT region, 'gamma', 'moments', g > 0, [4 / p ** 2, NULL, m - 2 * s / p, s * p / 2] FROM moments
    UNION ALL SELECT region, 'invgauss', 'moments', g > 0, [p ** 2 / 9, NULL, m - 3 * s / p, 27 * s / p ** 3]
        FROM moments
    UNION ALL SELECT region, 'lognorm', 'moments', g > 0,
        [sqrt(ln(1 + t * t)), NULL, m - s / t, s / t / sqrt(1 + t * t)] FROM moments
    UNION ALL SELECT region, 'triang', 'moments', s > 0, [greatest(0, least(1, 3 * u - 1)), NULL, low, r] FROM moments
    UNION ALL SELECT region, 'beta', 'moments', k >= 1e-6, [u * k, (1 - u) * k, low, r] FROM moments
)
SELECT region, family, method, clean[1] AS shape1, clean[2] AS shape2, clean[3] AS loc, clean[4] AS scale
FROM (SELECT *, if(defined, list_transform(fit, lambda x: if(abs(x) < 1e-9, 0, x)), NULL) AS clean FROM fits)
