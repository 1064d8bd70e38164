-- New cases on the days on which the total rose.
-- uses: regional_daily_metrics
SELECT report_date, sum(new_cases)::BIGINT AS new_case FROM regional_daily_metrics GROUP BY ALL HAVING new_case > 0
