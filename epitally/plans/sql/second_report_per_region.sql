-- Each region's second archive row.
SELECT row_id, region, report_date, confirmed, recovered, deaths
FROM daily_reports
WHERE region IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region ORDER BY row_id) = 2
