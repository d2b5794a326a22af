-- Cleaned animals with their contemporary group and derived indicators.
SELECT
    c.*,
    a.contemporary_group,
    (c.wt_200d - c.wt_100d) / 100 AS adg_100_200d,
    (c.wt_300d - c.wt_200d) / 100 AS adg_200_300d,
    (c.wt_200d - c.wt_birth) / 200 AS adg_birth_200d,
    c.gfw * 0.65 AS cfw,
    CASE WHEN c.micron + 0.1 <> 0 THEN 1 / (c.micron + 0.1) END AS micron_score,
    c.staple_len AS staple_len_score,
    CASE WHEN c.lambs_born > 0 THEN c.lambs_weaned / c.lambs_born END AS weaning_rate,
    c.preg_scan AS pregnancy_success,
    c.lambs_weaned AS reproductive_efficiency,
    CASE WHEN c.fec_count + 1 <> 0 THEN 1 / (c.fec_count + 1) END AS fec_score,
    CASE WHEN c.footrot_score IS NULL AND c.dag_score IS NULL THEN NULL
         ELSE (coalesce(5 - c.footrot_score, 0) + coalesce(5 - c.dag_score, 0))::DOUBLE
              / ((c.footrot_score IS NOT NULL)::INT + (c.dag_score IS NOT NULL)::INT) END AS health_score,
    c.temperament::DOUBLE AS temperament_score,
    coalesce(c.wt_300d >= 50, false) AND coalesce(c.footrot_score <= 2, true)
        AND coalesce(c.dag_score <= 2, true) AND coalesce(c.temperament >= 3, true) AS bse_pass,
    c.wt_200d AS wt_200d_adj,
    c.wt_300d AS wt_300d_adj,
    200 AS age_200d,
    300 AS age_300d
FROM clean_animals c
LEFT JOIN anchored_cohorts a USING (animal_id)
