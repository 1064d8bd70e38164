-- Regional reports under present names.
-- uses: named_reports
SELECT * REPLACE (replace(region, 'Orissa', 'Odisha') AS region) FROM named_reports
