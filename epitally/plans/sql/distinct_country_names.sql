-- The country names of the panel.
-- uses: country_daily_metrics
SELECT DISTINCT country FROM country_daily_metrics
