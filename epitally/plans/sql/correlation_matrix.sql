-- Pearson correlations of all pairs of features, from a self-join of the matrix in long form.
-- uses: feature_matrix
WITH numeric_cells AS (
    FROM (
        SELECT * EXCLUDE (region, lockdown_type, phase_flags) FROM feature_matrix
        UNION ALL BY NAME SELECT NULL AS row_id
    )
    UNPIVOT INCLUDE NULLS (x FOR label IN (COLUMNS(* EXCLUDE (row_id))))
), cells AS (
    SELECT row_id, label, x FROM numeric_cells
    UNION ALL
    SELECT row_id, 'LockdowType_' || phase, (phase = lockdown_type)::INT
    FROM (
        SELECT row_id, lockdown_type, unnest((SELECT list(DISTINCT lockdown_type) FROM feature_matrix)) AS phase
        FROM feature_matrix
    )
)
SELECT
    a.label AS label1,
    b.label AS label2,
    count(a.x + b.x) AS pair_count,
    CASE WHEN regr_sxx(a.x, b.x) > 0 AND regr_syy(a.x, b.x) > 0 THEN corr(a.x, b.x) END AS correlation,
    abs(correlation) AS abs_correlation
FROM cells AS a JOIN cells AS b ON a.row_id IS NOT DISTINCT FROM b.row_id
GROUP BY label1, label2
