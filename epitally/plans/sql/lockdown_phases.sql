-- Each report's lockdown phase.
SELECT reports.row_id, reports.region, report_date, CASE
    WHEN report_date < DATE '2020-03-06' THEN 'Open'
    WHEN report_date > DATE '2020-03-23' THEN 'National'
    ELSE regexp_replace(coalesce(closures.lockdown_type, 'Local'), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
END AS lockdown_type
FROM daily_reports AS reports
LEFT JOIN (
    FROM school_closures QUALIFY row_number() OVER (PARTITION BY region, closure_date ORDER BY row_id) = 1
) AS closures ON closures.region = reports.region AND closure_date = strftime(report_date, '%d/%m/%y')
