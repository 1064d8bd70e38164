-- New cases as a fraction of each day's confirmed total.
-- uses: regional_daily_metrics
SELECT report_date, sum(new_cases) / nullif(sum(confirmed), 0) AS percent_new FROM regional_daily_metrics GROUP BY ALL
