-- Each delivery's stated total against the sum of its regions.
SELECT
    source_id, archived_at, report_date,
    max(confirmed) FILTER (region = 'India') AS stated_total,
    count(*) FILTER (region <> 'India') AS regions,
    coalesce(sum(confirmed) FILTER (region <> 'India'), 0)::BIGINT AS region_sum,
    stated_total - region_sum AS difference
FROM (
    SELECT source_id, archived_at, report_date, region, max(confirmed) AS confirmed
    FROM daily_reports
    WHERE region IS NOT NULL AND report_date IS NOT NULL
    GROUP BY ALL
)
GROUP BY source_id, archived_at, report_date
