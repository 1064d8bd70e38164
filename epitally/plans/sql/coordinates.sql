-- Each region's first coordinates.
SELECT region, lat, lon FROM region_geo QUALIFY row_number() OVER (PARTITION BY region ORDER BY row_id) = 1
