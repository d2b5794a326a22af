-- Raw-unit category scores and the balanced composite for every animal.
WITH p AS (SELECT weights AS w FROM selection_presets WHERE preset_name = 'balanced'),
s AS (
    SELECT animal_id, sex, health_score, temperament_score,
        coalesce((coalesce(adg_100_200d, 0) + coalesce(adg_200_300d, 0) + coalesce(wt_200d_adj, 0) + coalesce(wt_300d_adj, 0))
            / nullif((adg_100_200d IS NOT NULL)::INT + (adg_200_300d IS NOT NULL)::INT + (wt_200d_adj IS NOT NULL)::INT + (wt_300d_adj IS NOT NULL)::INT, 0), 0) AS growth_score,
        coalesce((coalesce(gfw, 0) + coalesce(cfw, 0) + coalesce(micron_score, 0) + coalesce(staple_len_score, 0))
            / nullif((gfw IS NOT NULL)::INT + (cfw IS NOT NULL)::INT + (micron_score IS NOT NULL)::INT + (staple_len_score IS NOT NULL)::INT, 0), 0) AS wool_score,
        coalesce((coalesce(weaning_rate, 0) + coalesce(lambs_weaned, 0) + coalesce(pregnancy_success, 0))
            / nullif((weaning_rate IS NOT NULL)::INT + (lambs_weaned IS NOT NULL)::INT + (pregnancy_success IS NOT NULL)::INT, 0), 0) AS reproduction_score
    FROM animal_kpis
)
SELECT animal_id, sex, growth_score, wool_score, reproduction_score, health_score, temperament_score,
    (coalesce(growth_score * w.growth, 0) + coalesce(wool_score * w.wool, 0) + coalesce(reproduction_score * w.reproduction, 0)
     + coalesce(health_score * w.health, 0) + coalesce(temperament_score * w.temperament, 0))
    / (greatest(coalesce(w.growth, 0), 0) + greatest(coalesce(w.wool, 0), 0) + greatest(coalesce(w.reproduction, 0), 0)
       + greatest(coalesce(w.health, 0), 0) + greatest(coalesce(w.temperament, 0), 0)) AS composite_score
FROM s CROSS JOIN p
