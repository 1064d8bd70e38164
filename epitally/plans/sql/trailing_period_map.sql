-- Each region's last 30 days.
-- uses: regional_daily_metrics
SELECT
    region,
    count(*) AS days_reported,
    max(report_date) AS last_date,
    last(confirmed ORDER BY report_date) AS confirmed,
    sum(new_cases)::BIGINT AS new_cases,
    sum(new_recovered)::BIGINT AS new_recovered,
    sum(new_deaths)::BIGINT AS new_deaths,
    last(lat ORDER BY report_date) AS lat,
    last(lon ORDER BY report_date) AS lon
FROM regional_daily_metrics
WHERE report_date BETWEEN DATE '2020-04-15' AND DATE '2020-05-15'
GROUP BY ALL
