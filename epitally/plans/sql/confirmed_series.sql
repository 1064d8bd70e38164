-- Each region's highest known confirmed count of each day.
-- uses: named_reports
SELECT region, report_date, max(confirmed) AS confirmed FROM named_reports WHERE confirmed IS NOT NULL GROUP BY ALL
