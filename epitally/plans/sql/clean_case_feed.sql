-- The cleaned records of the patient feed.
WITH lists AS (
    SELECT feed_id, (payload -> 'raw_data')::JSON[] AS records
    FROM case_feeds
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload -> 'raw_data') = 'ARRAY' END
), texts AS (
    SELECT
        feed_id,
        record_no::INT AS record_no,
        record ->> 'patientnumber' AS patientnumber,
        record ->> 'agebracket' AS agebracket,
        record ->> 'gender' AS gender,
        record ->> 'nationality' AS nationality,
        record ->> 'detectedstate' AS detectedstate,
        record ->> 'detecteddistrict' AS detecteddistrict,
        record ->> 'detectedcity' AS detectedcity,
        record ->> 'currentstatus' AS currentstatus,
        record ->> 'typeoftransmission' AS typeoftransmission,
        record ->> 'notes' AS notes,
        record ->> 'dateannounced' AS dateannounced,
        record ->> 'statuschangedate' AS statuschangedate
    FROM (SELECT feed_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM lists)
), present AS (
    SELECT feed_id, record_no, CASE
        WHEN NOT regexp_full_match(COLUMNS(* EXCLUDE (feed_id, record_no)), '[\t-\r\x{85}\pZ]*')
        THEN COLUMNS(* EXCLUDE (feed_id, record_no))
    END
    FROM texts
), kept AS (
    SELECT *, agebracket AS age, dateannounced AS announced, coalesce(statuschangedate, dateannounced) AS changed
    FROM present
    WHERE list_count([*COLUMNS(* EXCLUDE (feed_id, record_no))]) > 5
)
SELECT
    feed_id,
    record_no,
    coalesce(patientnumber, 'Not Available') AS patientnumber,
    CASE WHEN age = '28-35' THEN 32 WHEN regexp_full_match(age, '\d{1,3}') THEN age::INT ELSE -1 END AS agebracket,
    CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE coalesce(gender, 'Not Available') END AS gender,
    coalesce(nationality, 'India') AS nationality,
    coalesce(detectedstate, 'Not Available') AS detectedstate,
    coalesce(detecteddistrict, 'Not Available') AS detecteddistrict,
    coalesce(detectedcity, 'Not Available') AS detectedcity,
    coalesce(currentstatus, 'Not Available') AS currentstatus,
    coalesce(typeoftransmission, 'Not Available') AS typeoftransmission,
    coalesce(notes, 'no notest') AS notes,
    CASE
        WHEN regexp_full_match(announced, '\d{4}-\d\d?-\d\d?') THEN try_strptime(announced, '%Y-%m-%d')
        WHEN regexp_full_match(announced, '\d\d?/\d\d?/\d{4}') THEN try_strptime(announced, '%d/%m/%Y')
    END::DATE AS dateannounced,
    CASE
        WHEN regexp_full_match(changed, '\d{4}-\d\d?-\d\d?') THEN try_strptime(changed, '%Y-%m-%d')
        WHEN regexp_full_match(changed, '\d\d?/\d\d?/\d{4}') THEN try_strptime(changed, '%d/%m/%Y')
    END::DATE AS statuschangedate
FROM kept
