-- Current animals with scores and scan clamped (nulls kept) and negative weights removed.
SELECT * REPLACE (
    CASE WHEN footrot_score IS NULL THEN NULL ELSE least(greatest(footrot_score, 0), 5) END AS footrot_score,
    CASE WHEN dag_score IS NULL THEN NULL ELSE least(greatest(dag_score, 0), 5) END AS dag_score,
    CASE WHEN temperament IS NULL THEN NULL ELSE least(greatest(temperament, 1), 5) END AS temperament,
    CASE WHEN preg_scan IS NULL THEN NULL ELSE least(greatest(preg_scan, 0.0), 1.0) END AS preg_scan,
    CASE WHEN wt_birth >= 0 THEN wt_birth END AS wt_birth,
    CASE WHEN wt_100d >= 0 THEN wt_100d END AS wt_100d,
    CASE WHEN wt_wean >= 0 THEN wt_wean END AS wt_wean,
    CASE WHEN wt_200d >= 0 THEN wt_200d END AS wt_200d,
    CASE WHEN wt_300d >= 0 THEN wt_300d END AS wt_300d,
    CASE WHEN gfw >= 0 THEN gfw END AS gfw)
FROM current_animals
