-- The number of regions that have reported.
-- uses: panel_reports
SELECT count(DISTINCT region) AS regions FROM panel_reports
