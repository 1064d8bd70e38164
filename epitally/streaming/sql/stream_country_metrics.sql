-- The streamed panel ends equal to the batch job's.
-- uses: country_daily_metrics
FROM country_daily_metrics
