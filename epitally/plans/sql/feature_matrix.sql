-- The numeric features of each report, with one flag per phase.
-- uses: growth_features, enriched_panel
WITH features AS (
    SELECT
        row_id, growth.region, growth.confirmed, growth.deaths, dtv18, ftv18, population, rural_population,
        urban_population, gender_ratio, area_km2, density, primary_centers, public_facilities, public_beds,
        day_of_case, case_growth, death_growth, daily_case, lockdown_type
    FROM growth_features AS growth JOIN enriched_panel USING (row_id)
)
SELECT * EXCLUDE (phases), list_transform(phases, lambda phase: (phase = lockdown_type)::INT) AS phase_flags
FROM (SELECT *, (SELECT list_sort(list(DISTINCT lockdown_type)) FROM features) AS phases FROM features)
