-- Per typed column: non-missing cells that do not parse, and the smallest of them.
WITH ws AS (
    SELECT chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
),
j AS (
    SELECT c.*,
        u.birth_date AS raw_birth_date, trim(u.birth_date, ws.chars) AS s_birth_date,
        u.wt_birth AS raw_wt_birth, trim(u.wt_birth, ws.chars) AS s_wt_birth,
        u.wt_100d AS raw_wt_100d, trim(u.wt_100d, ws.chars) AS s_wt_100d,
        u.wt_wean AS raw_wt_wean, trim(u.wt_wean, ws.chars) AS s_wt_wean,
        u.wt_200d AS raw_wt_200d, trim(u.wt_200d, ws.chars) AS s_wt_200d,
        u.wt_300d AS raw_wt_300d, trim(u.wt_300d, ws.chars) AS s_wt_300d,
        u.preg_scan AS raw_preg_scan, trim(u.preg_scan, ws.chars) AS s_preg_scan,
        u.lambs_born AS raw_lambs_born, trim(u.lambs_born, ws.chars) AS s_lambs_born,
        u.lambs_weaned AS raw_lambs_weaned, trim(u.lambs_weaned, ws.chars) AS s_lambs_weaned,
        u.fec_count AS raw_fec_count, trim(u.fec_count, ws.chars) AS s_fec_count,
        u.gfw AS raw_gfw, trim(u.gfw, ws.chars) AS s_gfw,
        u.micron AS raw_micron, trim(u.micron, ws.chars) AS s_micron,
        u.staple_len AS raw_staple_len, trim(u.staple_len, ws.chars) AS s_staple_len,
        u.footrot_score AS raw_footrot_score, trim(u.footrot_score, ws.chars) AS s_footrot_score,
        u.dag_score AS raw_dag_score, trim(u.dag_score, ws.chars) AS s_dag_score,
        u.temperament AS raw_temperament, trim(u.temperament, ws.chars) AS s_temperament,
        u.cull_flag AS raw_cull_flag, trim(u.cull_flag, ws.chars) AS s_cull_flag
    FROM coerce_to_schema c JOIN animal_uploads u USING (record_id) CROSS JOIN ws
),
bad AS (
    SELECT
        NOT (s_birth_date IS NULL OR s_birth_date = '' OR lower(s_birth_date) IN ('na', 'n/a', 'nan', 'null', '-')) AND birth_date IS NULL AS b_birth_date,
        NOT (s_wt_birth IS NULL OR s_wt_birth = '' OR lower(s_wt_birth) IN ('na', 'n/a', 'nan', 'null', '-')) AND wt_birth IS NULL AS b_wt_birth,
        NOT (s_wt_100d IS NULL OR s_wt_100d = '' OR lower(s_wt_100d) IN ('na', 'n/a', 'nan', 'null', '-')) AND wt_100d IS NULL AS b_wt_100d,
        NOT (s_wt_wean IS NULL OR s_wt_wean = '' OR lower(s_wt_wean) IN ('na', 'n/a', 'nan', 'null', '-')) AND wt_wean IS NULL AS b_wt_wean,
        NOT (s_wt_200d IS NULL OR s_wt_200d = '' OR lower(s_wt_200d) IN ('na', 'n/a', 'nan', 'null', '-')) AND wt_200d IS NULL AS b_wt_200d,
        NOT (s_wt_300d IS NULL OR s_wt_300d = '' OR lower(s_wt_300d) IN ('na', 'n/a', 'nan', 'null', '-')) AND wt_300d IS NULL AS b_wt_300d,
        NOT (s_preg_scan IS NULL OR s_preg_scan = '' OR lower(s_preg_scan) IN ('na', 'n/a', 'nan', 'null', '-')) AND preg_scan IS NULL AS b_preg_scan,
        NOT (s_lambs_born IS NULL OR s_lambs_born = '' OR lower(s_lambs_born) IN ('na', 'n/a', 'nan', 'null', '-')) AND lambs_born IS NULL AS b_lambs_born,
        NOT (s_lambs_weaned IS NULL OR s_lambs_weaned = '' OR lower(s_lambs_weaned) IN ('na', 'n/a', 'nan', 'null', '-')) AND lambs_weaned IS NULL AS b_lambs_weaned,
        NOT (s_fec_count IS NULL OR s_fec_count = '' OR lower(s_fec_count) IN ('na', 'n/a', 'nan', 'null', '-')) AND fec_count IS NULL AS b_fec_count,
        NOT (s_gfw IS NULL OR s_gfw = '' OR lower(s_gfw) IN ('na', 'n/a', 'nan', 'null', '-')) AND gfw IS NULL AS b_gfw,
        NOT (s_micron IS NULL OR s_micron = '' OR lower(s_micron) IN ('na', 'n/a', 'nan', 'null', '-')) AND micron IS NULL AS b_micron,
        NOT (s_staple_len IS NULL OR s_staple_len = '' OR lower(s_staple_len) IN ('na', 'n/a', 'nan', 'null', '-')) AND staple_len IS NULL AS b_staple_len,
        NOT (s_footrot_score IS NULL OR s_footrot_score = '' OR lower(s_footrot_score) IN ('na', 'n/a', 'nan', 'null', '-')) AND footrot_score IS NULL AS b_footrot_score,
        NOT (s_dag_score IS NULL OR s_dag_score = '' OR lower(s_dag_score) IN ('na', 'n/a', 'nan', 'null', '-')) AND dag_score IS NULL AS b_dag_score,
        NOT (s_temperament IS NULL OR s_temperament = '' OR lower(s_temperament) IN ('na', 'n/a', 'nan', 'null', '-')) AND temperament IS NULL AS b_temperament,
        NOT (s_cull_flag IS NULL OR s_cull_flag = '' OR lower(s_cull_flag) IN ('na', 'n/a', 'nan', 'null', '-')) AND (CASE WHEN (CASE WHEN regexp_full_match(s_cull_flag, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(s_cull_flag AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(s_cull_flag, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(s_cull_flag AS DOUBLE) END)) THEN TRY_CAST((CASE WHEN regexp_full_match(s_cull_flag, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(s_cull_flag AS DOUBLE) END) AS INTEGER) END) IS NULL AS b_cull_flag,
        raw_birth_date,
        raw_wt_birth,
        raw_wt_100d,
        raw_wt_wean,
        raw_wt_200d,
        raw_wt_300d,
        raw_preg_scan,
        raw_lambs_born,
        raw_lambs_weaned,
        raw_fec_count,
        raw_gfw,
        raw_micron,
        raw_staple_len,
        raw_footrot_score,
        raw_dag_score,
        raw_temperament,
        raw_cull_flag
    FROM j
)
SELECT 'birth_date' AS column_name, count(*) FILTER (WHERE b_birth_date) AS failures, min(raw_birth_date) FILTER (WHERE b_birth_date) AS sample FROM bad
UNION ALL
SELECT 'wt_birth' AS column_name, count(*) FILTER (WHERE b_wt_birth) AS failures, min(raw_wt_birth) FILTER (WHERE b_wt_birth) AS sample FROM bad
UNION ALL
SELECT 'wt_100d' AS column_name, count(*) FILTER (WHERE b_wt_100d) AS failures, min(raw_wt_100d) FILTER (WHERE b_wt_100d) AS sample FROM bad
UNION ALL
SELECT 'wt_wean' AS column_name, count(*) FILTER (WHERE b_wt_wean) AS failures, min(raw_wt_wean) FILTER (WHERE b_wt_wean) AS sample FROM bad
UNION ALL
SELECT 'wt_200d' AS column_name, count(*) FILTER (WHERE b_wt_200d) AS failures, min(raw_wt_200d) FILTER (WHERE b_wt_200d) AS sample FROM bad
UNION ALL
SELECT 'wt_300d' AS column_name, count(*) FILTER (WHERE b_wt_300d) AS failures, min(raw_wt_300d) FILTER (WHERE b_wt_300d) AS sample FROM bad
UNION ALL
SELECT 'preg_scan' AS column_name, count(*) FILTER (WHERE b_preg_scan) AS failures, min(raw_preg_scan) FILTER (WHERE b_preg_scan) AS sample FROM bad
UNION ALL
SELECT 'lambs_born' AS column_name, count(*) FILTER (WHERE b_lambs_born) AS failures, min(raw_lambs_born) FILTER (WHERE b_lambs_born) AS sample FROM bad
UNION ALL
SELECT 'lambs_weaned' AS column_name, count(*) FILTER (WHERE b_lambs_weaned) AS failures, min(raw_lambs_weaned) FILTER (WHERE b_lambs_weaned) AS sample FROM bad
UNION ALL
SELECT 'fec_count' AS column_name, count(*) FILTER (WHERE b_fec_count) AS failures, min(raw_fec_count) FILTER (WHERE b_fec_count) AS sample FROM bad
UNION ALL
SELECT 'gfw' AS column_name, count(*) FILTER (WHERE b_gfw) AS failures, min(raw_gfw) FILTER (WHERE b_gfw) AS sample FROM bad
UNION ALL
SELECT 'micron' AS column_name, count(*) FILTER (WHERE b_micron) AS failures, min(raw_micron) FILTER (WHERE b_micron) AS sample FROM bad
UNION ALL
SELECT 'staple_len' AS column_name, count(*) FILTER (WHERE b_staple_len) AS failures, min(raw_staple_len) FILTER (WHERE b_staple_len) AS sample FROM bad
UNION ALL
SELECT 'footrot_score' AS column_name, count(*) FILTER (WHERE b_footrot_score) AS failures, min(raw_footrot_score) FILTER (WHERE b_footrot_score) AS sample FROM bad
UNION ALL
SELECT 'dag_score' AS column_name, count(*) FILTER (WHERE b_dag_score) AS failures, min(raw_dag_score) FILTER (WHERE b_dag_score) AS sample FROM bad
UNION ALL
SELECT 'temperament' AS column_name, count(*) FILTER (WHERE b_temperament) AS failures, min(raw_temperament) FILTER (WHERE b_temperament) AS sample FROM bad
UNION ALL
SELECT 'cull_flag' AS column_name, count(*) FILTER (WHERE b_cull_flag) AS failures, min(raw_cull_flag) FILTER (WHERE b_cull_flag) AS sample FROM bad
