-- The first and last five reports in date order.
SELECT
    side,
    row_number() OVER (PARTITION BY side ORDER BY report_date NULLS LAST, row_id)::INT AS position,
    row_id, region, report_date, confirmed, recovered, deaths
FROM (
    (SELECT 'head' AS side, * FROM daily_reports ORDER BY report_date NULLS LAST, row_id LIMIT 5)
    UNION ALL
    (SELECT 'tail' AS side, * FROM daily_reports ORDER BY report_date DESC NULLS FIRST, row_id DESC LIMIT 5)
)
