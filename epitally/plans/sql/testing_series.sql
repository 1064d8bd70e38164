-- The testing series with parsed dates.
SELECT
    region,
    try_strptime(regexp_extract(test_date, '^\d\d-\d\d-\d\d$'), '%d-%m-%y')::DATE AS test_date,
    samples, confirmed, ratio
FROM test_reports
