-- The crowd-sourced patient list, cleaned.
SELECT
    case_id,
    coalesce(government_id, 'Not Available') AS government_id,
    CASE
        WHEN regexp_full_match(diagnosed_date, '\d{4}-\d\d?-\d\d?') THEN try_strptime(diagnosed_date, '%Y-%m-%d')
        WHEN regexp_full_match(diagnosed_date, '\d\d?/\d\d?/\d{4}') THEN try_strptime(diagnosed_date, '%d/%m/%Y')
    END::DATE AS diagnosed_date,
    coalesce(age, '-1') AS age,
    CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE coalesce(gender, 'Not Available') END AS gender,
    coalesce(detected_city, 'Not Available') AS detected_city,
    coalesce(detected_district, 'Not Available') AS detected_district,
    detected_state,
    current_status,
    coalesce(notes, 'no notest') AS notes,
    coalesce(contracted, 'Not Available') AS contracted,
    coalesce(nationality, 'India') AS nationality,
    CASE
        WHEN regexp_full_match(changed, '\d{4}-\d\d?-\d\d?') THEN try_strptime(changed, '%Y-%m-%d')
        WHEN regexp_full_match(changed, '\d\d?/\d\d?/\d{4}') THEN try_strptime(changed, '%d/%m/%Y')
    END::DATE AS status_change_date
FROM (
    SELECT *, coalesce(status_change_date, diagnosed_date) AS changed
    FROM case_list
    WHERE list_count([
        case_id::VARCHAR, government_id, diagnosed_date, age, gender, detected_city, detected_district, detected_state,
        current_status, notes, contracted, nationality, status_change_date
    ]) > 5
)
