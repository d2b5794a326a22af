-- Within-group z-score of each of the fourteen traits (sample standard deviation;
-- a group of equal values gives 0 to every member).
SELECT animal_id, contemporary_group,
    CASE WHEN contemporary_group IS NULL OR count(*) OVER g < 2 THEN NULL
         WHEN stddev_samp(wt_200d) OVER g = 0 THEN 0.0
         WHEN wt_200d IS NULL OR count(wt_200d) OVER g < 2 THEN NULL
         ELSE (wt_200d - avg(wt_200d) OVER g) / stddev_samp(wt_200d) OVER g END AS wt_200d_std,
    CASE WHEN contemporary_group IS NULL OR count(*) OVER g < 2 THEN NULL
         WHEN stddev_samp(wt_300d) OVER g = 0 THEN 0.0
         WHEN wt_300d IS NULL OR count(wt_300d) OVER g < 2 THEN NULL
         ELSE (wt_300d - avg(wt_300d) OVER g) / stddev_samp(wt_300d) OVER g END AS wt_300d_std,
    CASE WHEN contemporary_group IS NULL OR count(*) OVER g < 2 THEN NULL
         WHEN stddev_samp(adg_100_200d) OVER g = 0 THEN 0.0
         WHEN adg_100_200d IS NULL OR count(adg_100_200d) OVER g < 2 THEN NULL
         ELSE (adg_100_200d - avg(adg_100_200d) OVER g) / stddev_samp(adg_100_200d) OVER g END AS adg_100_200d_std,
    CASE WHEN contemporary_group IS NULL OR count(*) OVER g < 2 THEN NULL
         WHEN stddev_samp(adg_200_300d) OVER g = 0 THEN 0.0
         WHEN adg_200_300d IS NULL OR count(adg_200_300d) OVER g < 2 THEN NULL
         ELSE (adg_200_300d - avg(adg_200_300d) OVER g) / stddev_samp(adg_200_300d) OVER g END AS adg_200_300d_std,
    CASE WHEN contemporary_group IS NULL OR count(*) OVER g < 2 THEN NULL
         WHEN stddev_samp(gfw) OVER g = 0 THEN 0.0
         WHEN gfw IS NULL OR count(gfw) OVER g < 2 THEN NULL
         ELSE (gfw - avg(gfw) OVER g) / stddev_samp(gfw) OVER g END AS gfw_std,
    CASE WHEN contemporary_group IS NULL OR count(*) OVER g < 2 THEN NULL
         WHEN stddev_samp(cfw) OVER g = 0 THEN 0.0
         WHEN cfw IS NULL OR count(cfw) OVER g < 2 THEN NULL
         ELSE (cfw - avg(cfw) OVER g) / stddev_samp(cfw) OVER g END AS cfw_std,
    CASE WHEN contemporary_group IS NULL OR count(*) OVER g < 2 THEN NULL
         WHEN stddev_samp(micron) OVER g = 0 THEN 0.0
         WHEN micron IS NULL OR count(micron) OVER g < 2 THEN NULL
         ELSE (micron - avg(micron) OVER g) / stddev_samp(micron) OVER g END AS micron_std,
    CASE WHEN contemporary_group IS NULL OR count(*) OVER g < 2 THEN NULL
         WHEN stddev_samp(staple_len) OVER g = 0 THEN 0.0
         WHEN staple_len IS NULL OR count(staple_len) OVER g < 2 THEN NULL
         ELSE (staple_len - avg(staple_len) OVER g) / stddev_samp(staple_len) OVER g END AS staple_len_std,
    CASE WHEN contemporary_group IS NULL OR count(*) OVER g < 2 THEN NULL
         WHEN stddev_samp(weaning_rate) OVER g = 0 THEN 0.0
         WHEN weaning_rate IS NULL OR count(weaning_rate) OVER g < 2 THEN NULL
         ELSE (weaning_rate - avg(weaning_rate) OVER g) / stddev_samp(weaning_rate) OVER g END AS weaning_rate_std,
    CASE WHEN contemporary_group IS NULL OR count(*) OVER g < 2 THEN NULL
         WHEN stddev_samp(lambs_weaned) OVER g = 0 THEN 0.0
         WHEN lambs_weaned IS NULL OR count(lambs_weaned) OVER g < 2 THEN NULL
         ELSE (lambs_weaned - avg(lambs_weaned) OVER g) / stddev_samp(lambs_weaned) OVER g END AS lambs_weaned_std,
    CASE WHEN contemporary_group IS NULL OR count(*) OVER g < 2 THEN NULL
         WHEN stddev_samp(fec_count) OVER g = 0 THEN 0.0
         WHEN fec_count IS NULL OR count(fec_count) OVER g < 2 THEN NULL
         ELSE (fec_count - avg(fec_count) OVER g) / stddev_samp(fec_count) OVER g END AS fec_count_std,
    CASE WHEN contemporary_group IS NULL OR count(*) OVER g < 2 THEN NULL
         WHEN stddev_samp(footrot_score) OVER g = 0 THEN 0.0
         WHEN footrot_score IS NULL OR count(footrot_score) OVER g < 2 THEN NULL
         ELSE (footrot_score - avg(footrot_score) OVER g) / stddev_samp(footrot_score) OVER g END AS footrot_score_std,
    CASE WHEN contemporary_group IS NULL OR count(*) OVER g < 2 THEN NULL
         WHEN stddev_samp(dag_score) OVER g = 0 THEN 0.0
         WHEN dag_score IS NULL OR count(dag_score) OVER g < 2 THEN NULL
         ELSE (dag_score - avg(dag_score) OVER g) / stddev_samp(dag_score) OVER g END AS dag_score_std,
    CASE WHEN contemporary_group IS NULL OR count(*) OVER g < 2 THEN NULL
         WHEN stddev_samp(temperament) OVER g = 0 THEN 0.0
         WHEN temperament IS NULL OR count(temperament) OVER g < 2 THEN NULL
         ELSE (temperament - avg(temperament) OVER g) / stddev_samp(temperament) OVER g END AS temperament_std
FROM animal_kpis
WINDOW g AS (PARTITION BY contemporary_group)
