-- Ten bins of equal width over the daily confirmed totals. Edges are held in twentieths, which makes them integers.
-- uses: national_trend
WITH limits AS (
    SELECT
        20 * min(confirmed)::HUGEINT - if(min(confirmed) = max(confirmed), 10, 0) AS low,
        20 * max(confirmed)::HUGEINT + if(min(confirmed) = max(confirmed), 10, 0) AS high
    FROM national_trend
    HAVING count(*) > 0
), bins AS (
    SELECT unnest(range(1, 11))::INT AS bin_no, low, (high - low) // 10 AS width FROM limits
)
SELECT bin_no, (low + (bin_no - 1) * width) / 20 AS lower_edge, (low + bin_no * width) / 20 AS upper_edge, (
    SELECT count(*)
    FROM national_trend
    WHERE 20 * confirmed::HUGEINT >= low + (bin_no - 1) * width
        AND (20 * confirmed::HUGEINT < low + bin_no * width OR bin_no = 10)
) AS frequency
FROM bins
