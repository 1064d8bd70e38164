-- The reports of a region and day, totals left out.
SELECT * FROM daily_reports WHERE region <> 'India' AND report_date IS NOT NULL
