-- The downloaded patient list, cleaned.
SELECT
    case_id,
    coalesce(government_id, 'NotAvl') AS government_id,
    CASE
        WHEN regexp_full_match(diagnosed_date, '\d{4}-\d\d?-\d\d?') THEN try_strptime(diagnosed_date, '%Y-%m-%d')
        WHEN regexp_full_match(diagnosed_date, '\d\d?/\d\d?/\d{4}') THEN try_strptime(diagnosed_date, '%d/%m/%Y')
    END::DATE AS diagnosed_date,
    CASE WHEN age = '28-35' THEN 32 WHEN regexp_full_match(age, '\d{1,3}') THEN age::INT ELSE -1 END AS age,
    coalesce(gender, 'NotAvl') AS gender,
    coalesce(detected_city, 'NotAvl') AS detected_city,
    coalesce(detected_district, 'NotAvl') AS detected_district,
    detected_state,
    coalesce(nullif(nationality, 'Indian'), 'India') AS nationality,
    current_status,
    CASE
        WHEN regexp_full_match(changed, '\d{4}-\d\d?-\d\d?') THEN try_strptime(changed, '%Y-%m-%d')
        WHEN regexp_full_match(changed, '\d\d?/\d\d?/\d{4}') THEN try_strptime(changed, '%d/%m/%Y')
    END::DATE AS status_change_date,
    coalesce(notes, 'NotAvl') AS notes
FROM (
    SELECT *, coalesce(status_change_date, diagnosed_date) AS changed
    FROM case_list
    WHERE list_count([
        case_id::VARCHAR, government_id, diagnosed_date, age, gender, detected_city, detected_district, detected_state,
        nationality, current_status, status_change_date, notes
    ]) > 4
)
