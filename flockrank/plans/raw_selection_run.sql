-- Quick selection on typed current records under the balanced preset: hard
-- rules without soundness, scores from a few raw columns (nulls as 0), ranks,
-- and cull reasons without the reproduction rule.
WITH p AS (
    SELECT * FROM selection_presets WHERE preset_name = 'balanced'
),
survivors AS (
    SELECT c.*, p.weights AS w
    FROM current_animals c CROSS JOIN p
    WHERE (p.min_birth_weight IS NULL OR coalesce(c.wt_birth >= p.min_birth_weight, false))
      AND (p.max_footrot_score IS NULL OR coalesce(c.footrot_score <= p.max_footrot_score, false))
      AND (p.max_dag_score IS NULL OR coalesce(c.dag_score <= p.max_dag_score, false))
      AND (p.min_weaning_weight IS NULL OR coalesce(c.wt_wean >= p.min_weaning_weight, false))
      AND (p.max_micron IS NULL OR coalesce(c.micron <= p.max_micron, false))
),
scored AS (
    SELECT *,
        0.0 AS growth_score,
        coalesce(gfw, 0) AS wool_score,
        coalesce(lambs_weaned, 0) AS reproduction_score,
        coalesce(CASE WHEN footrot_score IS NULL AND dag_score IS NULL THEN NULL
                      ELSE (coalesce(5 - footrot_score, 0) + coalesce(5 - dag_score, 0))::DOUBLE
                           / ((footrot_score IS NOT NULL)::INT + (dag_score IS NOT NULL)::INT) END, 0) AS health,
        coalesce(temperament, 0)::DOUBLE AS temperament_score
    FROM survivors
),
composite AS (
    SELECT *,
        (coalesce(growth_score * w.growth, 0) + coalesce(wool_score * w.wool, 0) + coalesce(reproduction_score * w.reproduction, 0)
         + coalesce(health * w.health, 0) + coalesce(temperament_score * w.temperament, 0))
        / (greatest(coalesce(w.growth, 0), 0) + greatest(coalesce(w.wool, 0), 0) + greatest(coalesce(w.reproduction, 0), 0)
           + greatest(coalesce(w.health, 0), 0) + greatest(coalesce(w.temperament, 0), 0)) AS composite_score
    FROM scored
),
thresholds AS (
    SELECT quantile_cont(wt_300d, 0.1) AS w10, quantile_cont(health, 0.1) AS h10 FROM composite
),
ranked AS (
    SELECT c.*,
        rank() OVER (ORDER BY composite_score DESC) AS rank,
        CASE WHEN sex = 'Ram' THEN rank() OVER (PARTITION BY sex = 'Ram' ORDER BY composite_score DESC) END AS ram_rank,
        list_filter([
            CASE WHEN cull_flag = 1 THEN 'Existing cull flag' END,
            CASE WHEN wt_300d < t.w10 THEN 'Low 300d weight' END,
            CASE WHEN health < t.h10 THEN 'Poor health' END
        ], lambda x: x IS NOT NULL) AS reasons
    FROM composite c CROSS JOIN thresholds t
)
SELECT animal_id, sex, CAST(NULL AS VARCHAR) AS contemporary_group, composite_score, rank, ram_rank,
       coalesce(ram_rank <= 10, false) AS selection_recommended,
       len(reasons) > 0 AS cull_recommended,
       array_to_string(reasons, '; ') AS cull_reasons
FROM ranked
