-- The regional panel: counts, the previous calendar day's, their changes, rates and coordinates.
-- uses: region_day_totals, coordinates
SELECT
    today.region, today.report_date, today.confirmed, today.recovered, today.deaths, lat, lon,
    coalesce(earlier.confirmed, 0) AS confirmed_prev,
    coalesce(earlier.recovered, 0) AS recovered_prev,
    coalesce(earlier.deaths, 0) AS deaths_prev,
    today.confirmed - confirmed_prev AS new_cases,
    today.deaths - deaths_prev AS new_deaths,
    today.recovered - recovered_prev AS new_recovered,
    today.recovered / nullif(today.confirmed, 0) AS recovery_rate,
    today.deaths / nullif(today.confirmed, 0) AS death_rate
FROM region_day_totals AS today
LEFT JOIN region_day_totals AS earlier ON earlier.region = today.region AND earlier.report_date + 1 = today.report_date
LEFT JOIN coordinates ON coordinates.region = today.region
