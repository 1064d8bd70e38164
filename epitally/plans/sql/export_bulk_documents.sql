-- The fields of the exported documents.
-- uses: regional_daily_metrics
SELECT
    region, report_date::VARCHAR AS report_date, 'regions' AS index_name, confirmed, recovered, deaths,
    new_cases, new_deaths, new_recovered, recovery_rate::FLOAT AS recovery_rate, death_rate::FLOAT AS death_rate,
    CASE WHEN isfinite(lat) AND isfinite(lon) THEN lat END AS location_lat,
    CASE WHEN isfinite(lat) AND isfinite(lon) THEN lon END AS location_lon
FROM regional_daily_metrics
