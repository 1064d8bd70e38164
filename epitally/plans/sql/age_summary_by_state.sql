-- The known ages of each state's patients.
-- uses: clean_case_details
SELECT
    detected_state,
    count(*) AS patients,
    count(years) AS known_ages,
    avg(years) AS mean_age,
    min(years) AS min_age,
    quantile_cont(years, 0.25) AS q1,
    quantile_cont(years, 0.5) AS median_age,
    quantile_cont(years, 0.75) AS q3,
    max(years) AS max_age
FROM (SELECT detected_state, nullif(age, -1) AS years FROM clean_case_details)
WHERE detected_state IS NOT NULL
GROUP BY ALL
