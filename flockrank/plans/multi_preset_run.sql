-- Full selection under every preset whose weights sum to 1 (+-0.001) with a
-- known method: survivors of its hard rules, raw-unit category scores, ranks
-- overall and among rams, and cull reasons, all per preset.
WITH p AS (
    SELECT * FROM selection_presets
    WHERE abs(weights.growth + weights.wool + weights.reproduction + weights.health + weights.temperament - 1) <= 0.001
      AND normalization_method IN ('percentile', 'zscore')
),
survivors AS (
    SELECT k.*, p.preset_name, p.weights AS w
    FROM animal_kpis k CROSS JOIN p
    WHERE (p.min_birth_weight IS NULL OR coalesce(k.wt_birth >= p.min_birth_weight, false))
      AND (p.max_footrot_score IS NULL OR coalesce(k.footrot_score <= p.max_footrot_score, false))
      AND (p.max_dag_score IS NULL OR coalesce(k.dag_score <= p.max_dag_score, false))
      AND (p.min_weaning_weight IS NULL OR coalesce(k.wt_wean >= p.min_weaning_weight, false))
      AND (p.max_micron IS NULL OR coalesce(k.micron <= p.max_micron, false))
      AND (NOT coalesce(p.bse_pass_required, false) OR coalesce(k.bse_pass, false))
),
scored AS (
    SELECT *,
        coalesce((coalesce(adg_100_200d, 0) + coalesce(adg_200_300d, 0) + coalesce(wt_200d_adj, 0) + coalesce(wt_300d_adj, 0))
            / nullif((adg_100_200d IS NOT NULL)::INT + (adg_200_300d IS NOT NULL)::INT + (wt_200d_adj IS NOT NULL)::INT + (wt_300d_adj IS NOT NULL)::INT, 0), 0) AS growth_score,
        coalesce((coalesce(gfw, 0) + coalesce(cfw, 0) + coalesce(micron_score, 0) + coalesce(staple_len_score, 0))
            / nullif((gfw IS NOT NULL)::INT + (cfw IS NOT NULL)::INT + (micron_score IS NOT NULL)::INT + (staple_len_score IS NOT NULL)::INT, 0), 0) AS wool_score,
        coalesce((coalesce(weaning_rate, 0) + coalesce(lambs_weaned, 0) + coalesce(pregnancy_success, 0))
            / nullif((weaning_rate IS NOT NULL)::INT + (lambs_weaned IS NOT NULL)::INT + (pregnancy_success IS NOT NULL)::INT, 0), 0) AS reproduction_score
    FROM survivors
),
composite AS (
    SELECT *,
        (coalesce(growth_score * w.growth, 0) + coalesce(wool_score * w.wool, 0) + coalesce(reproduction_score * w.reproduction, 0)
         + coalesce(health_score * w.health, 0) + coalesce(temperament_score * w.temperament, 0))
        / (greatest(coalesce(w.growth, 0), 0) + greatest(coalesce(w.wool, 0), 0) + greatest(coalesce(w.reproduction, 0), 0)
           + greatest(coalesce(w.health, 0), 0) + greatest(coalesce(w.temperament, 0), 0)) AS composite_score
    FROM scored
),
thresholds AS (
    SELECT preset_name, quantile_cont(wt_300d, 0.1) AS w10, quantile_cont(health_score, 0.1) AS h10
    FROM composite GROUP BY preset_name
),
ranked AS (
    SELECT c.*,
        rank() OVER (PARTITION BY c.preset_name ORDER BY composite_score DESC) AS rank,
        CASE WHEN sex = 'Ram' THEN rank() OVER (PARTITION BY c.preset_name, sex = 'Ram' ORDER BY composite_score DESC) END AS ram_rank,
        list_filter([
            CASE WHEN cull_flag = 1 THEN 'Existing cull flag' END,
            CASE WHEN wt_300d < t.w10 THEN 'Low 300d weight' END,
            CASE WHEN health_score < t.h10 THEN 'Poor health' END,
            CASE WHEN weaning_rate < 0.5 THEN 'Poor reproduction' END
        ], lambda x: x IS NOT NULL) AS reasons
    FROM composite c JOIN thresholds t USING (preset_name)
)
SELECT preset_name, animal_id, sex, contemporary_group, composite_score, rank, ram_rank,
    coalesce(ram_rank <= 10, false) AS selection_recommended,
    len(reasons) > 0 AS cull_recommended,
    array_to_string(reasons, '; ') AS cull_reasons
FROM ranked
