-- Fences of the nine winsorized traits and the values outside them, taken
-- after the clamps and before clipping.
WITH staged AS (
    SELECT CASE WHEN wt_birth >= 0 THEN wt_birth END AS wt_birth,
           CASE WHEN wt_100d >= 0 THEN wt_100d END AS wt_100d,
           CASE WHEN wt_wean >= 0 THEN wt_wean END AS wt_wean,
           CASE WHEN wt_200d >= 0 THEN wt_200d END AS wt_200d,
           CASE WHEN wt_300d >= 0 THEN wt_300d END AS wt_300d,
           fec_count,
           CASE WHEN gfw >= 0 THEN gfw END AS gfw,
           micron, staple_len
    FROM current_animals
),
long AS (
    SELECT * FROM staged UNPIVOT (value FOR column_name IN (wt_birth, wt_100d, wt_wean, wt_200d, wt_300d, fec_count, gfw, micron, staple_len))
),
q AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY column_name
),
f AS (
    SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
),
names AS (
    SELECT * FROM (VALUES ('wt_birth'), ('wt_100d'), ('wt_wean'), ('wt_200d'), ('wt_300d'), ('fec_count'), ('gfw'), ('micron'), ('staple_len')) AS t(column_name)
)
SELECT n.column_name, f.q1, f.q3, f.lower, f.upper,
       (SELECT count(*) FROM long l WHERE l.column_name = n.column_name AND (l.value < f.lower OR l.value > f.upper)) AS outliers
FROM names n LEFT JOIN f USING (column_name)
