-- Each report's growth since the region's report before.
-- uses: named_reports
SELECT
    row_id, region, report_date, confirmed, recovered, deaths,
    min(report_date) OVER (PARTITION BY region) AS first_case_date,
    (report_date - first_case_date)::INT AS day_of_case,
    coalesce(lag(confirmed) OVER series, 0) AS confirmed_prev,
    coalesce(lag(deaths) OVER series, 0) AS deaths_prev,
    coalesce(confirmed / nullif(confirmed_prev, 0), 0) AS case_growth,
    coalesce(deaths / nullif(deaths_prev, 0), 0) AS death_growth,
    coalesce(abs(confirmed - confirmed_prev), 0) AS daily_case
FROM named_reports
WINDOW series AS (PARTITION BY region ORDER BY report_date, row_id)
