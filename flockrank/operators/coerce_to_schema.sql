-- Typed animal records, one per upload line: the parsing rules written as SQL.
-- Cells are stripped of surrounding white space; empty text and the placeholder
-- words NA, N/A, NaN, null and - (any case) are missing, except that cull_reason
-- keeps a lone '-'. Numbers are plain decimals; whole-number fields drop fractions
-- to null; dates must be real YYYY-MM-DD dates.
WITH ws AS (
    SELECT chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
),
stripped AS (
    SELECT
        u.record_id, u.file_id, u.received_at,
        trim(u.animal_id, ws.chars) AS animal_id,
        trim(u.sex, ws.chars) AS sex,
        trim(u.birth_date, ws.chars) AS birth_date,
        trim(u.sire_id, ws.chars) AS sire_id,
        trim(u.dam_id, ws.chars) AS dam_id,
        trim(u.mgmt_group, ws.chars) AS mgmt_group,
        trim(u.wt_birth, ws.chars) AS wt_birth,
        trim(u.wt_100d, ws.chars) AS wt_100d,
        trim(u.wt_wean, ws.chars) AS wt_wean,
        trim(u.wt_200d, ws.chars) AS wt_200d,
        trim(u.wt_300d, ws.chars) AS wt_300d,
        trim(u.preg_scan, ws.chars) AS preg_scan,
        trim(u.lambs_born, ws.chars) AS lambs_born,
        trim(u.lambs_weaned, ws.chars) AS lambs_weaned,
        trim(u.fec_count, ws.chars) AS fec_count,
        trim(u.footrot_score, ws.chars) AS footrot_score,
        trim(u.dag_score, ws.chars) AS dag_score,
        trim(u.gfw, ws.chars) AS gfw,
        trim(u.micron, ws.chars) AS micron,
        trim(u.staple_len, ws.chars) AS staple_len,
        trim(u.temperament, ws.chars) AS temperament,
        trim(u.cull_flag, ws.chars) AS cull_flag,
        trim(u.cull_reason, ws.chars) AS cull_reason,
        trim(u.birth_type, ws.chars) AS birth_type,
        trim(u.rear_type, ws.chars) AS rear_type,
        trim(u.season, ws.chars) AS season
    FROM animal_uploads u CROSS JOIN ws
),
present AS (
    SELECT
        record_id, file_id, received_at,
        CASE WHEN animal_id IS NULL OR animal_id = '' OR lower(animal_id) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE animal_id END AS animal_id,
        CASE WHEN sex IS NULL OR sex = '' OR lower(sex) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE sex END AS sex,
        CASE WHEN birth_date IS NULL OR birth_date = '' OR lower(birth_date) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE birth_date END AS birth_date,
        CASE WHEN sire_id IS NULL OR sire_id = '' OR lower(sire_id) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE sire_id END AS sire_id,
        CASE WHEN dam_id IS NULL OR dam_id = '' OR lower(dam_id) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE dam_id END AS dam_id,
        CASE WHEN mgmt_group IS NULL OR mgmt_group = '' OR lower(mgmt_group) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE mgmt_group END AS mgmt_group,
        CASE WHEN wt_birth IS NULL OR wt_birth = '' OR lower(wt_birth) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE wt_birth END AS wt_birth,
        CASE WHEN wt_100d IS NULL OR wt_100d = '' OR lower(wt_100d) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE wt_100d END AS wt_100d,
        CASE WHEN wt_wean IS NULL OR wt_wean = '' OR lower(wt_wean) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE wt_wean END AS wt_wean,
        CASE WHEN wt_200d IS NULL OR wt_200d = '' OR lower(wt_200d) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE wt_200d END AS wt_200d,
        CASE WHEN wt_300d IS NULL OR wt_300d = '' OR lower(wt_300d) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE wt_300d END AS wt_300d,
        CASE WHEN preg_scan IS NULL OR preg_scan = '' OR lower(preg_scan) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE preg_scan END AS preg_scan,
        CASE WHEN lambs_born IS NULL OR lambs_born = '' OR lower(lambs_born) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE lambs_born END AS lambs_born,
        CASE WHEN lambs_weaned IS NULL OR lambs_weaned = '' OR lower(lambs_weaned) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE lambs_weaned END AS lambs_weaned,
        CASE WHEN fec_count IS NULL OR fec_count = '' OR lower(fec_count) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE fec_count END AS fec_count,
        CASE WHEN footrot_score IS NULL OR footrot_score = '' OR lower(footrot_score) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE footrot_score END AS footrot_score,
        CASE WHEN dag_score IS NULL OR dag_score = '' OR lower(dag_score) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE dag_score END AS dag_score,
        CASE WHEN gfw IS NULL OR gfw = '' OR lower(gfw) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE gfw END AS gfw,
        CASE WHEN micron IS NULL OR micron = '' OR lower(micron) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE micron END AS micron,
        CASE WHEN staple_len IS NULL OR staple_len = '' OR lower(staple_len) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE staple_len END AS staple_len,
        CASE WHEN temperament IS NULL OR temperament = '' OR lower(temperament) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE temperament END AS temperament,
        CASE WHEN cull_flag IS NULL OR cull_flag = '' OR lower(cull_flag) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE cull_flag END AS cull_flag,
        CASE WHEN cull_reason IS NULL OR cull_reason = '' OR lower(cull_reason) IN ('na', 'n/a', 'nan', 'null') THEN NULL ELSE cull_reason END AS cull_reason,
        CASE WHEN birth_type IS NULL OR birth_type = '' OR lower(birth_type) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE birth_type END AS birth_type,
        CASE WHEN rear_type IS NULL OR rear_type = '' OR lower(rear_type) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE rear_type END AS rear_type,
        CASE WHEN season IS NULL OR season = '' OR lower(season) IN ('na', 'n/a', 'nan', 'null', '-') THEN NULL ELSE season END AS season
    FROM stripped
),
numbers AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(footrot_score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(footrot_score AS DOUBLE) END AS footrot_score_num,
        CASE WHEN regexp_full_match(dag_score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(dag_score AS DOUBLE) END AS dag_score_num,
        CASE WHEN regexp_full_match(temperament, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(temperament AS DOUBLE) END AS temperament_num,
        CASE WHEN regexp_full_match(cull_flag, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(cull_flag AS DOUBLE) END AS cull_flag_num
    FROM present
)
SELECT
    record_id,
    file_id,
    animal_id,
    upper(left(sex, 1)) || lower(substr(sex, 2)) AS sex,
    CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS birth_date,
    sire_id,
    dam_id,
    mgmt_group,
    CASE WHEN regexp_full_match(wt_birth, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(wt_birth AS DOUBLE) END AS wt_birth,
    CASE WHEN regexp_full_match(wt_100d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(wt_100d AS DOUBLE) END AS wt_100d,
    CASE WHEN regexp_full_match(wt_wean, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(wt_wean AS DOUBLE) END AS wt_wean,
    CASE WHEN regexp_full_match(wt_200d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(wt_200d AS DOUBLE) END AS wt_200d,
    CASE WHEN regexp_full_match(wt_300d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(wt_300d AS DOUBLE) END AS wt_300d,
    CASE WHEN regexp_full_match(preg_scan, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(preg_scan AS DOUBLE) END AS preg_scan,
    CASE WHEN regexp_full_match(lambs_born, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(lambs_born AS DOUBLE) END AS lambs_born,
    CASE WHEN regexp_full_match(lambs_weaned, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(lambs_weaned AS DOUBLE) END AS lambs_weaned,
    CASE WHEN regexp_full_match(fec_count, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fec_count AS DOUBLE) END AS fec_count,
    CASE WHEN footrot_score_num = floor(footrot_score_num) THEN TRY_CAST(footrot_score_num AS INTEGER) END AS footrot_score,
    CASE WHEN dag_score_num = floor(dag_score_num) THEN TRY_CAST(dag_score_num AS INTEGER) END AS dag_score,
    CASE WHEN regexp_full_match(gfw, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(gfw AS DOUBLE) END AS gfw,
    CASE WHEN regexp_full_match(micron, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(micron AS DOUBLE) END AS micron,
    CASE WHEN regexp_full_match(staple_len, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(staple_len AS DOUBLE) END AS staple_len,
    CASE WHEN temperament_num = floor(temperament_num) THEN TRY_CAST(temperament_num AS INTEGER) END AS temperament,
    coalesce(CASE WHEN cull_flag_num = floor(cull_flag_num) THEN TRY_CAST(cull_flag_num AS INTEGER) END, 0) AS cull_flag,
    cull_reason,
    birth_type,
    rear_type,
    season,
    received_at
FROM numbers
