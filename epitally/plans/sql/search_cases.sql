-- Hospitalized or recovered women with 'hills' in their notes or places.
-- uses: clean_case_export
SELECT case_id, diagnosed_date, age, gender, detected_city, detected_district, detected_state, current_status, notes
FROM clean_case_export
WHERE regexp_matches(concat_ws(' ', notes, detected_city, detected_district, detected_state), '[Hh][Ii][Ll][Ll][Ss]')
    AND gender = 'Female'
    AND current_status IN ('Hospitalized', 'Recovered')
