-- Patients by age band and gender.
-- uses: clean_case_export
SELECT
    if(years = -1, -1, years // 10 * 10) AS age_band,
    gender,
    count(*) AS patients,
    count(*) / (SELECT count(*) FROM clean_case_export) AS share
FROM (
    SELECT
        gender,
        CASE WHEN age = '28-35' THEN 32 WHEN regexp_full_match(age, '\d{1,3}') THEN age::INT ELSE -1 END AS years
    FROM clean_case_export
)
GROUP BY age_band, gender
