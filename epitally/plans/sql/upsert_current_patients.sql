-- Each patient's latest record.
-- uses: clean_case_feed
SELECT
    cleaned.* EXCLUDE (feed_id, record_no),
    feed_id,
    (min(fetched_at) OVER (PARTITION BY patientnumber))::DATE AS first_seen
FROM clean_case_feed AS cleaned JOIN case_feeds USING (feed_id)
WHERE patientnumber <> 'Not Available'
QUALIFY row_number() OVER (PARTITION BY patientnumber ORDER BY fetched_at DESC, feed_id DESC, record_no DESC) = 1
