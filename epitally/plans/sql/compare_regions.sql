-- Three regions' confirmed cases side by side.
-- uses: region_day_totals
SELECT
    report_date,
    first(confirmed) FILTER (region = 'Zarvath') AS zarvath,
    first(confirmed) FILTER (region = 'Odisha') AS odisha,
    first(confirmed) FILTER (region = 'Punjab') AS punjab
FROM region_day_totals
GROUP BY ALL
