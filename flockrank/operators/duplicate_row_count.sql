-- Lines repeating an earlier line in all 26 business fields (null equals null).
WITH g AS (
    SELECT count(*) AS n FROM animal_uploads
    GROUP BY animal_id, sex, birth_date, sire_id, dam_id, mgmt_group, wt_birth, wt_100d, wt_wean, wt_200d,
             wt_300d, preg_scan, lambs_born, lambs_weaned, fec_count, footrot_score, dag_score, gfw, micron,
             staple_len, temperament, cull_flag, cull_reason, birth_type, rear_type, season
    HAVING count(*) >= 2
)
SELECT coalesce(sum(n - 1), 0) AS duplicate_rows, count(*) AS groups FROM g
