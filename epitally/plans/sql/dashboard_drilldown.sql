-- Four panels over one period, for each state and overall.
-- uses: regional_daily_metrics, daily_tests_and_cases, clean_case_export, upsert_current_patients
WITH finished AS (
    SELECT 'cases' AS panel, region AS state, report_date AS dated, confirmed, new_cases, new_recovered, new_deaths
    FROM regional_daily_metrics
    UNION ALL BY NAME
    SELECT 'tests' AS panel, region AS state, test_date AS dated, coalesce(new_samples, 0) AS new_samples
    FROM daily_tests_and_cases
    WHERE region <> 'India'
    UNION ALL BY NAME
    SELECT
        'age_gender' AS panel, detected_state AS state, diagnosed_date AS dated, gender, 1 AS one,
        CASE WHEN age = '28-35' THEN 30 WHEN regexp_full_match(age, '\d{1,3}') THEN age::INT // 10 * 10 ELSE -1 END
        AS age_band
    FROM clean_case_export
    UNION ALL BY NAME
    SELECT 'transmission' AS panel, detectedstate AS state, dateannounced AS dated, typeoftransmission, 1 AS one
    FROM upsert_current_patients
), viewed AS (
    FROM finished WHERE state IS NOT NULL UNION ALL SELECT * REPLACE (NULL AS state) FROM finished
)
SELECT
    state, panel, if(one IS NULL, dated, NULL) AS day, age_band, gender, typeoftransmission,
    sum(confirmed)::BIGINT AS confirmed, sum(new_cases)::BIGINT AS new_cases,
    sum(new_recovered)::BIGINT AS new_recovered, sum(new_deaths)::BIGINT AS new_deaths,
    sum(new_samples)::BIGINT AS new_samples, sum(one)::BIGINT AS patients,
    sum(one) / sum(sum(one)) OVER (PARTITION BY state, panel) AS share
FROM viewed
WHERE dated BETWEEN '2020-04-15' AND '2020-05-15'
GROUP BY state, panel, day, age_band, gender, typeoftransmission
