-- Each patient's spells of one status.
-- uses: clean_case_feed
WITH listed AS (
    SELECT patientnumber, fetched_at, currentstatus, statuschangedate
    FROM clean_case_feed JOIN case_feeds USING (feed_id)
    WHERE patientnumber <> 'Not Available'
    QUALIFY row_number() OVER (PARTITION BY patientnumber, fetched_at ORDER BY feed_id DESC, record_no DESC) = 1
), changes AS (
    FROM listed
    QUALIFY currentstatus IS DISTINCT FROM lag(currentstatus) OVER (PARTITION BY patientnumber ORDER BY fetched_at)
)
SELECT
    patientnumber, (row_number() OVER spells)::INT AS spell_no, currentstatus, statuschangedate,
    fetched_at AS valid_from, lead(fetched_at) OVER spells AS valid_to
FROM changes
WINDOW spells AS (PARTITION BY patientnumber ORDER BY fetched_at)
