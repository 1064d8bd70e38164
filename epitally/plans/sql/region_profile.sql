-- Each visited region with the first row of its name in each table.
-- uses: clean_tourism, clean_census, clean_hospitals
SELECT
    region, dtv18, ftv18, population, rural_population, urban_population, gender_ratio, area_km2, density,
    primary_centers, public_facilities, public_beds
FROM (FROM clean_tourism QUALIFY row_number() OVER (PARTITION BY region ORDER BY row_id) = 1)
LEFT JOIN (FROM clean_census QUALIFY row_number() OVER (PARTITION BY region ORDER BY row_id) = 1) USING (region)
LEFT JOIN (FROM clean_hospitals QUALIFY row_number() OVER (PARTITION BY region ORDER BY row_id) = 1) USING (region)
