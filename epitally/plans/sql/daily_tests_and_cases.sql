-- New samples and positives beside the official count.
-- uses: testing_series, region_day_totals
SELECT
    fullest.region, test_date, samples,
    fullest.confirmed AS positives,
    samples - lag(samples) OVER series AS new_samples,
    (test_date - lag(test_date) OVER series)::INT AS days_covered,
    positives / nullif(samples, 0) AS positive_share,
    official.confirmed AS official_confirmed
FROM (
    FROM testing_series
    WHERE region IS NOT NULL AND test_date IS NOT NULL AND samples IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region, test_date ORDER BY samples DESC, confirmed DESC NULLS LAST) = 1
) AS fullest
LEFT JOIN region_day_totals AS official ON official.region = fullest.region AND report_date = test_date
WINDOW series AS (PARTITION BY fullest.region ORDER BY test_date)
