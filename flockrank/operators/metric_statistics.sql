-- Distribution statistics of the fifteen indicators (soundness as 1/0).
WITH v AS (
    SELECT CAST(adg_100_200d AS DOUBLE) AS adg_100_200d, CAST(adg_200_300d AS DOUBLE) AS adg_200_300d, CAST(adg_birth_200d AS DOUBLE) AS adg_birth_200d, CAST(cfw AS DOUBLE) AS cfw, CAST(micron_score AS DOUBLE) AS micron_score, CAST(staple_len_score AS DOUBLE) AS staple_len_score, CAST(weaning_rate AS DOUBLE) AS weaning_rate, CAST(pregnancy_success AS DOUBLE) AS pregnancy_success, CAST(reproductive_efficiency AS DOUBLE) AS reproductive_efficiency, CAST(fec_score AS DOUBLE) AS fec_score, CAST(health_score AS DOUBLE) AS health_score, CAST(temperament_score AS DOUBLE) AS temperament_score, CAST(bse_pass AS DOUBLE) AS bse_pass, CAST(wt_200d_adj AS DOUBLE) AS wt_200d_adj, CAST(wt_300d_adj AS DOUBLE) AS wt_300d_adj
    FROM animal_kpis
),
long AS (
    SELECT * FROM v UNPIVOT INCLUDE NULLS (value FOR metric IN (adg_100_200d, adg_200_300d, adg_birth_200d, cfw, micron_score, staple_len_score, weaning_rate, pregnancy_success, reproductive_efficiency, fec_score, health_score, temperament_score, bse_pass, wt_200d_adj, wt_300d_adj))
)
SELECT metric, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, max(value) AS max,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75
FROM long
GROUP BY metric
