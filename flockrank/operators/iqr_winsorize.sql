-- Clamped current animals with nine traits clipped to their whole-table 1.5 IQR fences.
WITH staged AS (SELECT * FROM clamp_and_null_negative),
long AS (
    SELECT * FROM staged UNPIVOT (value FOR column_name IN (wt_birth, wt_100d, wt_wean, wt_200d, wt_300d, fec_count, gfw, micron, staple_len))
),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY column_name),
f AS (
    SELECT
        max(CASE WHEN column_name = 'wt_birth' THEN q1 - 1.5 * (q3 - q1) END) AS wt_birth_lo, max(CASE WHEN column_name = 'wt_birth' THEN q3 + 1.5 * (q3 - q1) END) AS wt_birth_hi,
        max(CASE WHEN column_name = 'wt_100d' THEN q1 - 1.5 * (q3 - q1) END) AS wt_100d_lo, max(CASE WHEN column_name = 'wt_100d' THEN q3 + 1.5 * (q3 - q1) END) AS wt_100d_hi,
        max(CASE WHEN column_name = 'wt_wean' THEN q1 - 1.5 * (q3 - q1) END) AS wt_wean_lo, max(CASE WHEN column_name = 'wt_wean' THEN q3 + 1.5 * (q3 - q1) END) AS wt_wean_hi,
        max(CASE WHEN column_name = 'wt_200d' THEN q1 - 1.5 * (q3 - q1) END) AS wt_200d_lo, max(CASE WHEN column_name = 'wt_200d' THEN q3 + 1.5 * (q3 - q1) END) AS wt_200d_hi,
        max(CASE WHEN column_name = 'wt_300d' THEN q1 - 1.5 * (q3 - q1) END) AS wt_300d_lo, max(CASE WHEN column_name = 'wt_300d' THEN q3 + 1.5 * (q3 - q1) END) AS wt_300d_hi,
        max(CASE WHEN column_name = 'fec_count' THEN q1 - 1.5 * (q3 - q1) END) AS fec_count_lo, max(CASE WHEN column_name = 'fec_count' THEN q3 + 1.5 * (q3 - q1) END) AS fec_count_hi,
        max(CASE WHEN column_name = 'gfw' THEN q1 - 1.5 * (q3 - q1) END) AS gfw_lo, max(CASE WHEN column_name = 'gfw' THEN q3 + 1.5 * (q3 - q1) END) AS gfw_hi,
        max(CASE WHEN column_name = 'micron' THEN q1 - 1.5 * (q3 - q1) END) AS micron_lo, max(CASE WHEN column_name = 'micron' THEN q3 + 1.5 * (q3 - q1) END) AS micron_hi,
        max(CASE WHEN column_name = 'staple_len' THEN q1 - 1.5 * (q3 - q1) END) AS staple_len_lo, max(CASE WHEN column_name = 'staple_len' THEN q3 + 1.5 * (q3 - q1) END) AS staple_len_hi
    FROM q
)
SELECT staged.* REPLACE (
    CASE WHEN wt_birth IS NULL THEN NULL ELSE least(greatest(wt_birth, wt_birth_lo), wt_birth_hi) END AS wt_birth,
    CASE WHEN wt_100d IS NULL THEN NULL ELSE least(greatest(wt_100d, wt_100d_lo), wt_100d_hi) END AS wt_100d,
    CASE WHEN wt_wean IS NULL THEN NULL ELSE least(greatest(wt_wean, wt_wean_lo), wt_wean_hi) END AS wt_wean,
    CASE WHEN wt_200d IS NULL THEN NULL ELSE least(greatest(wt_200d, wt_200d_lo), wt_200d_hi) END AS wt_200d,
    CASE WHEN wt_300d IS NULL THEN NULL ELSE least(greatest(wt_300d, wt_300d_lo), wt_300d_hi) END AS wt_300d,
    CASE WHEN fec_count IS NULL THEN NULL ELSE least(greatest(fec_count, fec_count_lo), fec_count_hi) END AS fec_count,
    CASE WHEN gfw IS NULL THEN NULL ELSE least(greatest(gfw, gfw_lo), gfw_hi) END AS gfw,
    CASE WHEN micron IS NULL THEN NULL ELSE least(greatest(micron, micron_lo), micron_hi) END AS micron,
    CASE WHEN staple_len IS NULL THEN NULL ELSE least(greatest(staple_len, staple_len_lo), staple_len_hi) END AS staple_len)
FROM staged CROSS JOIN f
