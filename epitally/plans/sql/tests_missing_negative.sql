-- Test reports without a count of negatives.
SELECT
    region,
    CASE
        WHEN regexp_full_match(test_date, '\d\d-\d\d-\d\d') THEN try_strptime(test_date, '%d-%m-%y')
        WHEN regexp_full_match(test_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
            THEN try_strptime(test_date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
    END::DATE::VARCHAR AS iso_date,
    samples,
    confirmed
FROM test_reports
WHERE negative IS NULL OR isnan(negative)
