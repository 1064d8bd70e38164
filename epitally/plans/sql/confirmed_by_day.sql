-- Cumulative confirmed cases per day.
-- uses: region_day_totals
SELECT report_date, sum(confirmed)::BIGINT AS confirmed FROM region_day_totals GROUP BY ALL
