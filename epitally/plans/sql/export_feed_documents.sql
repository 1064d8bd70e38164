-- The documents of the country, patient and test indexes.
-- uses: country_daily_metrics, clean_case_feed, testing_series
SELECT 'countries' AS index_name, * REPLACE (report_date::VARCHAR AS report_date) FROM country_daily_metrics
UNION ALL BY NAME
SELECT
    'patients' AS index_name,
    * REPLACE (dateannounced::VARCHAR AS dateannounced, statuschangedate::VARCHAR AS statuschangedate)
FROM clean_case_feed
UNION ALL BY NAME
SELECT 'tests' AS index_name, * REPLACE (test_date::VARCHAR AS test_date, if(isfinite(ratio), ratio, NULL) AS ratio)
FROM testing_series
