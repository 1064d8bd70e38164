-- Three countries' new cases beside the world's.
-- uses: country_daily_metrics
SELECT
    report_date,
    first(new_cases) FILTER (country = 'India') AS india,
    first(new_cases) FILTER (country = 'United States') AS united_states,
    first(new_cases) FILTER (country = 'South Korea') AS south_korea,
    sum(new_cases)::BIGINT AS world
FROM country_daily_metrics
GROUP BY ALL
