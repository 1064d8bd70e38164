-- Every place against all others at the same age of their outbreaks.
-- uses: region_day_totals, country_daily_metrics
WITH aged AS (
    SELECT
        kind, place,
        (report_date - min(report_date) FILTER (confirmed > 0) OVER (PARTITION BY kind, place))::INT AS outbreak_day,
        report_date, confirmed
    FROM (
        SELECT 'region' AS kind, region AS place, report_date, confirmed FROM region_day_totals
        UNION ALL SELECT 'country', country, report_date, confirmed FROM country_daily_metrics
    )
)
SELECT
    *,
    count(*) FILTER (kind = 'region') OVER as_old AS regions,
    regions - count(*) FILTER (kind = 'region') OVER not_above AS regions_above,
    count(*) FILTER (kind = 'country') OVER as_old AS countries,
    countries - count(*) FILTER (kind = 'country') OVER not_above AS countries_above
FROM aged
WHERE outbreak_day >= 0
WINDOW as_old AS (PARTITION BY outbreak_day), not_above AS (PARTITION BY outbreak_day ORDER BY confirmed)
