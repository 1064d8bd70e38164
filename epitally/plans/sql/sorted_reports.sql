-- All reports, numbered in descending order of confirmed cases.
SELECT
    row_id, region, report_date, confirmed, recovered, deaths,
    row_number() OVER (ORDER BY confirmed DESC NULLS LAST, report_date NULLS LAST, row_id) AS position
FROM daily_reports
