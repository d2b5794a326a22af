-- Contract rule codes broken by each upload line, as of 2026-07-01.
WITH ws AS (
    SELECT chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
),
raw AS (
    SELECT u.record_id,
        trim(u.birth_date, ws.chars) AS birth_date,
        trim(u.wt_birth, ws.chars) AS wt_birth,
        trim(u.wt_100d, ws.chars) AS wt_100d,
        trim(u.wt_wean, ws.chars) AS wt_wean,
        trim(u.wt_200d, ws.chars) AS wt_200d,
        trim(u.wt_300d, ws.chars) AS wt_300d,
        trim(u.preg_scan, ws.chars) AS preg_scan,
        trim(u.lambs_born, ws.chars) AS lambs_born,
        trim(u.lambs_weaned, ws.chars) AS lambs_weaned,
        trim(u.fec_count, ws.chars) AS fec_count,
        trim(u.gfw, ws.chars) AS gfw,
        trim(u.micron, ws.chars) AS micron,
        trim(u.staple_len, ws.chars) AS staple_len,
        trim(u.footrot_score, ws.chars) AS footrot_score,
        trim(u.dag_score, ws.chars) AS dag_score,
        trim(u.temperament, ws.chars) AS temperament,
        trim(u.cull_flag, ws.chars) AS cull_flag
    FROM animal_uploads u CROSS JOIN ws
),
present AS (
    SELECT record_id,
        NOT (birth_date IS NULL OR birth_date = '' OR lower(birth_date) IN ('na', 'n/a', 'nan', 'null', '-')) AS has_birth_date,
        NOT (wt_birth IS NULL OR wt_birth = '' OR lower(wt_birth) IN ('na', 'n/a', 'nan', 'null', '-')) AS has_wt_birth,
        NOT (wt_100d IS NULL OR wt_100d = '' OR lower(wt_100d) IN ('na', 'n/a', 'nan', 'null', '-')) AS has_wt_100d,
        NOT (wt_wean IS NULL OR wt_wean = '' OR lower(wt_wean) IN ('na', 'n/a', 'nan', 'null', '-')) AS has_wt_wean,
        NOT (wt_200d IS NULL OR wt_200d = '' OR lower(wt_200d) IN ('na', 'n/a', 'nan', 'null', '-')) AS has_wt_200d,
        NOT (wt_300d IS NULL OR wt_300d = '' OR lower(wt_300d) IN ('na', 'n/a', 'nan', 'null', '-')) AS has_wt_300d,
        NOT (preg_scan IS NULL OR preg_scan = '' OR lower(preg_scan) IN ('na', 'n/a', 'nan', 'null', '-')) AS has_preg_scan,
        NOT (lambs_born IS NULL OR lambs_born = '' OR lower(lambs_born) IN ('na', 'n/a', 'nan', 'null', '-')) AS has_lambs_born,
        NOT (lambs_weaned IS NULL OR lambs_weaned = '' OR lower(lambs_weaned) IN ('na', 'n/a', 'nan', 'null', '-')) AS has_lambs_weaned,
        NOT (fec_count IS NULL OR fec_count = '' OR lower(fec_count) IN ('na', 'n/a', 'nan', 'null', '-')) AS has_fec_count,
        NOT (gfw IS NULL OR gfw = '' OR lower(gfw) IN ('na', 'n/a', 'nan', 'null', '-')) AS has_gfw,
        NOT (micron IS NULL OR micron = '' OR lower(micron) IN ('na', 'n/a', 'nan', 'null', '-')) AS has_micron,
        NOT (staple_len IS NULL OR staple_len = '' OR lower(staple_len) IN ('na', 'n/a', 'nan', 'null', '-')) AS has_staple_len,
        NOT (footrot_score IS NULL OR footrot_score = '' OR lower(footrot_score) IN ('na', 'n/a', 'nan', 'null', '-')) AS has_footrot_score,
        NOT (dag_score IS NULL OR dag_score = '' OR lower(dag_score) IN ('na', 'n/a', 'nan', 'null', '-')) AS has_dag_score,
        NOT (temperament IS NULL OR temperament = '' OR lower(temperament) IN ('na', 'n/a', 'nan', 'null', '-')) AS has_temperament,
        NOT (cull_flag IS NULL OR cull_flag = '' OR lower(cull_flag) IN ('na', 'n/a', 'nan', 'null', '-')) AS has_cull_flag,
        CASE WHEN regexp_full_match(cull_flag, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(cull_flag AS DOUBLE) END AS cull_flag_num
    FROM raw
),
j AS (
    SELECT c.*, p.* EXCLUDE (record_id),
           CASE WHEN p.cull_flag_num = floor(p.cull_flag_num) THEN TRY_CAST(p.cull_flag_num AS INTEGER) END AS cull_flag_parsed
    FROM coerce_to_schema c JOIN present p USING (record_id)
)
SELECT record_id, animal_id, list_sort(list_filter([
    CASE WHEN animal_id IS NULL THEN 'missing_animal_id' END,
    CASE WHEN sex IS NULL THEN 'missing_sex' END,
    CASE WHEN birth_date IS NULL THEN 'missing_birth_date' END,
    CASE WHEN mgmt_group IS NULL THEN 'missing_mgmt_group' END,
    CASE WHEN sex NOT IN ('Ewe', 'Ram', 'Wether') THEN 'invalid_sex' END,
    CASE WHEN birth_date > DATE '2026-07-01' THEN 'future_birth_date' END,
    CASE WHEN (has_birth_date AND birth_date IS NULL)
          OR (has_wt_birth AND wt_birth IS NULL)
          OR (has_wt_100d AND wt_100d IS NULL)
          OR (has_wt_wean AND wt_wean IS NULL)
          OR (has_wt_200d AND wt_200d IS NULL)
          OR (has_wt_300d AND wt_300d IS NULL)
          OR (has_preg_scan AND preg_scan IS NULL)
          OR (has_lambs_born AND lambs_born IS NULL)
          OR (has_lambs_weaned AND lambs_weaned IS NULL)
          OR (has_fec_count AND fec_count IS NULL)
          OR (has_gfw AND gfw IS NULL)
          OR (has_micron AND micron IS NULL)
          OR (has_staple_len AND staple_len IS NULL)
          OR (has_footrot_score AND footrot_score IS NULL)
          OR (has_dag_score AND dag_score IS NULL)
          OR (has_temperament AND temperament IS NULL)
          OR (has_cull_flag AND cull_flag_parsed IS NULL) THEN 'unparseable_value' END,
    CASE WHEN wt_birth < 0 OR wt_100d < 0 OR wt_wean < 0 OR wt_200d < 0 OR wt_300d < 0 OR gfw < 0 OR micron < 0
          OR staple_len < 0 OR fec_count < 0 OR lambs_born < 0 OR lambs_weaned < 0 THEN 'negative_value' END,
    CASE WHEN preg_scan < 0 OR preg_scan > 1 THEN 'preg_scan_range' END,
    CASE WHEN footrot_score < 0 OR footrot_score > 5 OR dag_score < 0 OR dag_score > 5
          OR temperament < 1 OR temperament > 5 OR cull_flag NOT IN (0, 1) THEN 'score_range' END,
    CASE WHEN (wt_100d <> 0 AND coalesce(wt_birth, 0) <> 0 AND wt_100d < coalesce(wt_birth, 0))
          OR (wt_200d <> 0 AND wt_100d <> 0 AND wt_200d < wt_100d)
          OR (wt_300d <> 0 AND wt_200d <> 0 AND wt_300d < wt_200d) THEN 'weight_regress' END
], lambda x: x IS NOT NULL)) AS violations
FROM j
