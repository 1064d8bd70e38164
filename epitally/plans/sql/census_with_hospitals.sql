-- Every census row with every hospital row of its name.
-- uses: clean_census, clean_hospitals
SELECT
    people.*,
    sheets.row_id AS row_id_hospitals, source_id, sheets.region AS region_hospitals,
    primary_centers, public_facilities, public_beds
FROM clean_census AS people LEFT JOIN clean_hospitals AS sheets ON sheets.region = people.region
