-- Which tables know each reported name.
-- uses: clean_tourism, clean_census, clean_hospitals
SELECT
    region,
    reports,
    EXISTS (FROM region_geo AS other WHERE other.region = reported.region) AS in_geo,
    EXISTS (FROM school_closures AS other WHERE other.region = reported.region) AS in_closures,
    EXISTS (FROM clean_tourism AS other WHERE other.region = reported.region) AS in_tourism,
    EXISTS (FROM clean_census AS other WHERE other.region = reported.region) AS in_census,
    EXISTS (FROM clean_hospitals AS other WHERE other.region = reported.region) AS in_hospitals
FROM (SELECT region, count(*) AS reports FROM daily_reports WHERE region <> 'India' GROUP BY ALL) AS reported
