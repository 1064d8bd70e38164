-- The features by the strength of their correlation with confirmed cases.
-- uses: correlation_matrix
SELECT
    label2 AS feature, pair_count, abs_correlation,
    row_number() OVER (ORDER BY round(abs_correlation, 6) DESC NULLS LAST, label2)::INT AS position
FROM correlation_matrix
WHERE label1 = 'confirmed'
