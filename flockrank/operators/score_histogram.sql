-- Survivors' composite scores in 20 equal-width bins between the lowest and highest.
WITH b AS (SELECT min(composite_score) AS lo, max(composite_score) AS hi FROM selection_scored),
bins AS (
    SELECT k AS bin, lo + (k - 1) * (hi - lo) / 20 AS lower,
           CASE WHEN k = 20 THEN hi ELSE lo + k * (hi - lo) / 20 END AS upper
    FROM range(1, 21) t(k) CROSS JOIN b
)
SELECT bins.bin, bins.lower, bins.upper,
    (SELECT count(*) FROM selection_scored s
     WHERE (bins.bin = 1 AND s.composite_score = bins.lower AND bins.lower = bins.upper)
        OR (bins.lower < bins.upper AND s.composite_score >= bins.lower
            AND (s.composite_score < bins.upper OR (bins.bin = 20 AND s.composite_score = bins.upper)))) AS animals
FROM bins
