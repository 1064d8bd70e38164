-- The raw region names of three tables.
SELECT 'daily_reports' AS table_name, region FROM daily_reports
UNION SELECT 'census', region FROM census
UNION SELECT 'hospitals', region FROM hospitals
