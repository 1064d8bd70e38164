-- Gaps, repeats, falls and late reports of each region.
-- uses: panel_reports
WITH by_day AS (
    SELECT
        region, report_date, count(*) AS reports, max(confirmed) AS confirmed,
        count(*) FILTER (archived_at::DATE > report_date) AS late
    FROM panel_reports
    GROUP BY ALL
), steps AS (
    SELECT region, report_date, confirmed < lag(confirmed) OVER (PARTITION BY region ORDER BY report_date) AS fell
    FROM by_day
    WHERE confirmed IS NOT NULL
)
SELECT
    region,
    min(report_date) AS first_date,
    max(report_date) AS last_date,
    count(*) AS days_reported,
    last_date - first_date + 1 - days_reported AS missing_days,
    count(*) FILTER (reports > 1) AS repeated_days,
    count(*) FILTER (fell) AS falls,
    sum(late)::BIGINT AS late_reports
FROM by_day LEFT JOIN steps USING (region, report_date)
GROUP BY region
