-- Ten bins of equal width over the daily new cases. Edges are held in twentieths, which makes them integers.
-- uses: country_daily_metrics
WITH limits AS (
    SELECT
        20 * min(new_cases)::HUGEINT - if(min(new_cases) = max(new_cases), 10, 0) AS low,
        20 * max(new_cases)::HUGEINT + if(min(new_cases) = max(new_cases), 10, 0) AS high
    FROM country_daily_metrics
    HAVING count(*) > 0
), bins AS (
    SELECT unnest(range(1, 11))::INT AS bin_no, low, (high - low) // 10 AS width FROM limits
)
SELECT bin_no, (low + (bin_no - 1) * width) / 20 AS lower_edge, (low + bin_no * width) / 20 AS upper_edge, (
    SELECT count(*)
    FROM country_daily_metrics
    WHERE 20 * new_cases::HUGEINT >= low + (bin_no - 1) * width
        AND (20 * new_cases::HUGEINT < low + bin_no * width OR bin_no = 10)
) AS frequency
FROM bins
