-- Each region's growth in each phase.
-- uses: growth_features, lockdown_phases
SELECT
    region,
    lockdown_type,
    count(*) AS reports,
    count(DISTINCT report_date) AS days,
    sum(daily_case) / count(DISTINCT report_date) AS mean_daily_case,
    avg(confirmed / nullif(confirmed_prev, 0)) AS mean_case_growth,
    bool_or(day_of_case = 0) AS first_reported_here
FROM growth_features JOIN (SELECT row_id, lockdown_type FROM lockdown_phases) USING (row_id)
GROUP BY ALL
