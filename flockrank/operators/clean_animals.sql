-- Cleaned current animals: defaults, sex synonyms and upper-case groups,
-- null-safe clamps, negative weights to null, then each of nine traits clipped
-- to its 1.5 IQR fences taken over the whole clamped table.
WITH staged AS (
    SELECT
        record_id, file_id, animal_id,
        CASE upper(left(sex, 1)) || lower(substr(sex, 2))
            WHEN 'Female' THEN 'Ewe' WHEN 'Male' THEN 'Ram' WHEN 'Castrated' THEN 'Wether'
            ELSE upper(left(sex, 1)) || lower(substr(sex, 2)) END AS sex,
        birth_date,
        coalesce(sire_id, 'Unknown') AS sire_id,
        coalesce(dam_id, 'Unknown') AS dam_id,
        upper(mgmt_group) AS mgmt_group,
        CASE WHEN wt_birth >= 0 THEN wt_birth END AS wt_birth,
        CASE WHEN wt_100d >= 0 THEN wt_100d END AS wt_100d,
        CASE WHEN wt_wean >= 0 THEN wt_wean END AS wt_wean,
        CASE WHEN wt_200d >= 0 THEN wt_200d END AS wt_200d,
        CASE WHEN wt_300d >= 0 THEN wt_300d END AS wt_300d,
        CASE WHEN preg_scan IS NULL THEN NULL WHEN preg_scan < 0 THEN 0.0 WHEN preg_scan > 1 THEN 1.0 ELSE preg_scan END AS preg_scan,
        lambs_born, lambs_weaned, fec_count,
        CASE WHEN footrot_score IS NULL THEN NULL WHEN footrot_score < 0 THEN 0 WHEN footrot_score > 5 THEN 5 ELSE footrot_score END AS footrot_score,
        CASE WHEN dag_score IS NULL THEN NULL WHEN dag_score < 0 THEN 0 WHEN dag_score > 5 THEN 5 ELSE dag_score END AS dag_score,
        CASE WHEN gfw >= 0 THEN gfw END AS gfw,
        micron, staple_len,
        CASE WHEN temperament IS NULL THEN NULL WHEN temperament < 1 THEN 1 WHEN temperament > 5 THEN 5 ELSE temperament END AS temperament,
        coalesce(cull_flag, 0) AS cull_flag,
        coalesce(cull_reason, 'Unknown') AS cull_reason,
        birth_type, rear_type, season, received_at
    FROM current_animals
),
q AS (
    SELECT
        quantile_cont(wt_birth, [0.25, 0.75]) AS wt_birth,
        quantile_cont(wt_100d, [0.25, 0.75]) AS wt_100d,
        quantile_cont(wt_wean, [0.25, 0.75]) AS wt_wean,
        quantile_cont(wt_200d, [0.25, 0.75]) AS wt_200d,
        quantile_cont(wt_300d, [0.25, 0.75]) AS wt_300d,
        quantile_cont(fec_count, [0.25, 0.75]) AS fec_count,
        quantile_cont(gfw, [0.25, 0.75]) AS gfw,
        quantile_cont(micron, [0.25, 0.75]) AS micron,
        quantile_cont(staple_len, [0.25, 0.75]) AS staple_len
    FROM staged
),
f AS (
    SELECT
        wt_birth[1] - 1.5 * (wt_birth[2] - wt_birth[1]) AS wt_birth_lo, wt_birth[2] + 1.5 * (wt_birth[2] - wt_birth[1]) AS wt_birth_hi,
        wt_100d[1] - 1.5 * (wt_100d[2] - wt_100d[1]) AS wt_100d_lo, wt_100d[2] + 1.5 * (wt_100d[2] - wt_100d[1]) AS wt_100d_hi,
        wt_wean[1] - 1.5 * (wt_wean[2] - wt_wean[1]) AS wt_wean_lo, wt_wean[2] + 1.5 * (wt_wean[2] - wt_wean[1]) AS wt_wean_hi,
        wt_200d[1] - 1.5 * (wt_200d[2] - wt_200d[1]) AS wt_200d_lo, wt_200d[2] + 1.5 * (wt_200d[2] - wt_200d[1]) AS wt_200d_hi,
        wt_300d[1] - 1.5 * (wt_300d[2] - wt_300d[1]) AS wt_300d_lo, wt_300d[2] + 1.5 * (wt_300d[2] - wt_300d[1]) AS wt_300d_hi,
        fec_count[1] - 1.5 * (fec_count[2] - fec_count[1]) AS fec_count_lo, fec_count[2] + 1.5 * (fec_count[2] - fec_count[1]) AS fec_count_hi,
        gfw[1] - 1.5 * (gfw[2] - gfw[1]) AS gfw_lo, gfw[2] + 1.5 * (gfw[2] - gfw[1]) AS gfw_hi,
        micron[1] - 1.5 * (micron[2] - micron[1]) AS micron_lo, micron[2] + 1.5 * (micron[2] - micron[1]) AS micron_hi,
        staple_len[1] - 1.5 * (staple_len[2] - staple_len[1]) AS staple_len_lo, staple_len[2] + 1.5 * (staple_len[2] - staple_len[1]) AS staple_len_hi
    FROM q
)
SELECT
    record_id, file_id, animal_id, sex, birth_date, sire_id, dam_id, mgmt_group,
    CASE WHEN wt_birth < wt_birth_lo THEN wt_birth_lo WHEN wt_birth > wt_birth_hi THEN wt_birth_hi ELSE wt_birth END AS wt_birth,
    CASE WHEN wt_100d < wt_100d_lo THEN wt_100d_lo WHEN wt_100d > wt_100d_hi THEN wt_100d_hi ELSE wt_100d END AS wt_100d,
    CASE WHEN wt_wean < wt_wean_lo THEN wt_wean_lo WHEN wt_wean > wt_wean_hi THEN wt_wean_hi ELSE wt_wean END AS wt_wean,
    CASE WHEN wt_200d < wt_200d_lo THEN wt_200d_lo WHEN wt_200d > wt_200d_hi THEN wt_200d_hi ELSE wt_200d END AS wt_200d,
    CASE WHEN wt_300d < wt_300d_lo THEN wt_300d_lo WHEN wt_300d > wt_300d_hi THEN wt_300d_hi ELSE wt_300d END AS wt_300d,
    preg_scan, lambs_born, lambs_weaned,
    CASE WHEN fec_count < fec_count_lo THEN fec_count_lo WHEN fec_count > fec_count_hi THEN fec_count_hi ELSE fec_count END AS fec_count,
    footrot_score, dag_score,
    CASE WHEN gfw < gfw_lo THEN gfw_lo WHEN gfw > gfw_hi THEN gfw_hi ELSE gfw END AS gfw,
    CASE WHEN micron < micron_lo THEN micron_lo WHEN micron > micron_hi THEN micron_hi ELSE micron END AS micron,
    CASE WHEN staple_len < staple_len_lo THEN staple_len_lo WHEN staple_len > staple_len_hi THEN staple_len_hi ELSE staple_len END AS staple_len,
    temperament, cull_flag, cull_reason, birth_type, rear_type, season, received_at
FROM staged CROSS JOIN f
