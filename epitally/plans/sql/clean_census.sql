-- The census with numeric areas. Density is rounded half to even by integer arithmetic.
WITH numbers AS (
    SELECT *, nullif(replace(regexp_extract(area, '^[\t-\r\x{85}\pZ]*(\d[\d,]*(\.\d+)?)', 1), ',', ''), '') AS digits
    FROM census
), fractions AS (
    SELECT
        *,
        abs(population) * ('10' || repeat('0', len(split_part(digits, '.', 2))))::HUGEINT AS dividend,
        nullif(replace(digits, '.', '')::HUGEINT, 0) AS divisor,
        dividend // divisor AS tenths,
        2 * (dividend % divisor) + tenths % 2 > divisor AS goes_up
    FROM numbers
)
SELECT
    row_id,
    regexp_replace(region, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS region,
    population, rural_population, urban_population, gender_ratio,
    digits::DOUBLE AS area_km2,
    sign(population) * (tenths + goes_up::INT) / 10 AS density
FROM fractions
