-- Daily gains and weaning rates outside [0, 1] and the soundness pass rate.
SELECT
    count(*) FILTER (WHERE (adg_100_200d IS NOT NULL AND (adg_100_200d < 0 OR adg_100_200d > 1))
                        OR (adg_200_300d IS NOT NULL AND (adg_200_300d < 0 OR adg_200_300d > 1))) AS adg_out_of_range,
    count(*) FILTER (WHERE weaning_rate IS NOT NULL AND (weaning_rate < 0 OR weaning_rate > 1)) AS weaning_rate_out_of_range,
    count(*) FILTER (WHERE bse_pass) / count(*) AS bse_pass_rate,
    count(*) FILTER (WHERE bse_pass) / count(*) < 0.5 AS bse_rate_low
FROM animal_kpis
