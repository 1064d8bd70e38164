-- Confirmed cases per day and region up to the day shown.
-- uses: region_day_totals
SELECT report_date, region, confirmed FROM region_day_totals WHERE report_date <= DATE '2020-05-15'
