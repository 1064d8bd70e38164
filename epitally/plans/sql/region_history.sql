-- One region's reports in date order.
-- uses: lockdown_phases
SELECT
    row_id, region, report_date, confirmed, recovered, deaths, lockdown_type,
    row_number() OVER (ORDER BY report_date NULLS LAST, row_id) AS position
FROM daily_reports JOIN (SELECT row_id, lockdown_type FROM lockdown_phases) USING (row_id)
WHERE region = 'Zarvath'
