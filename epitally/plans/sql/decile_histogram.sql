-- Counts between each region's deciles. Cut-offs are held in tenths, which makes them integers.
-- uses: confirmed_series
WITH series AS (
    SELECT region, list(confirmed::HUGEINT ORDER BY confirmed) AS sorted, count(*) - 1 AS steps
    FROM confirmed_series
    GROUP BY region
), bins AS (
    SELECT region, sorted, unnest(range(1, 11))::INT AS bin_no, list_transform(range(11), lambda tenth:
        sorted[tenth * steps // 10 + 1] * (10 - tenth * steps % 10)
        + coalesce(sorted[tenth * steps // 10 + 2], 0) * (tenth * steps % 10)
    ) AS edges
    FROM series
), counted AS (
    SELECT region, bin_no, edges[bin_no] / 10 AS lower_edge, edges[bin_no + 1] / 10 AS upper_edge, len(list_filter(
        sorted, lambda x: 10 * x >= edges[bin_no] AND (10 * x < edges[bin_no + 1] OR bin_no = 10)
    )) AS observed
    FROM bins
)
SELECT *, (sum(observed) OVER (PARTITION BY region ORDER BY bin_no))::BIGINT AS cumulative_observed FROM counted
