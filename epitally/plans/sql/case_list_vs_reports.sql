-- Listed patients against the official count.
-- uses: region_day_totals, clean_case_export
SELECT
    region, report_date, confirmed,
    count(*) FILTER (diagnosed_date = report_date) AS listed_today,
    count(diagnosed_date) AS listed_so_far,
    listed_so_far / nullif(confirmed, 0) AS coverage
FROM region_day_totals
LEFT JOIN clean_case_export ON detected_state = region AND diagnosed_date <= report_date
GROUP BY region, report_date, confirmed
