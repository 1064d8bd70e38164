-- Every regional report with every visitor row of its name.
-- uses: clean_tourism
SELECT
    reports.row_id, reports.region, report_date, confirmed, recovered, deaths,
    visits.row_id AS row_id_tourism, visits.region AS region_tourism, dtv18, ftv18
FROM daily_reports AS reports
LEFT JOIN clean_tourism AS visits ON visits.region = reports.region
WHERE reports.region IS DISTINCT FROM 'India'
