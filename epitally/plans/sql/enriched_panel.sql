-- Every regional report with its phase and completed profile.
-- uses: lockdown_phases, region_profile
WITH donor AS (
    FROM region_profile
    WHERE region = 'Jammu and Kashmir' AND (SELECT count(*) FROM daily_reports WHERE region = 'Jammu and Kashmir') > 1
)
SELECT
    row_id, region, report_date, confirmed, recovered, deaths, lockdown_type,
    dtv18, ftv18, population, rural_population, urban_population, gender_ratio, area_km2, density,
    coalesce(primary_centers, (SELECT primary_centers FROM donor)) AS primary_centers,
    coalesce(public_facilities, (SELECT public_facilities FROM donor)) AS public_facilities,
    coalesce(public_beds, (SELECT public_beds FROM donor)) AS public_beds
FROM daily_reports
JOIN (SELECT row_id, lockdown_type FROM lockdown_phases) USING (row_id)
LEFT JOIN region_profile USING (region)
WHERE region IS DISTINCT FROM 'India'
