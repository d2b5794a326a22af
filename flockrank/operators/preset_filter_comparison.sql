-- Survivors and per-rule removals of every preset on the same animals.
SELECT p.preset_name,
    count(*) FILTER (WHERE (p.min_birth_weight IS NULL OR coalesce(k.wt_birth >= p.min_birth_weight, false))
        AND (p.max_footrot_score IS NULL OR coalesce(k.footrot_score <= p.max_footrot_score, false))
        AND (p.max_dag_score IS NULL OR coalesce(k.dag_score <= p.max_dag_score, false))
        AND (p.min_weaning_weight IS NULL OR coalesce(k.wt_wean >= p.min_weaning_weight, false))
        AND (p.max_micron IS NULL OR coalesce(k.micron <= p.max_micron, false))
        AND (NOT coalesce(p.bse_pass_required, false) OR coalesce(k.bse_pass, false))) AS survivors,
    count(*) FILTER (WHERE p.min_birth_weight IS NOT NULL AND NOT coalesce(k.wt_birth >= p.min_birth_weight, false)) AS removed_birth,
    count(*) FILTER (WHERE p.max_footrot_score IS NOT NULL AND NOT coalesce(k.footrot_score <= p.max_footrot_score, false)) AS removed_footrot,
    count(*) FILTER (WHERE p.max_dag_score IS NOT NULL AND NOT coalesce(k.dag_score <= p.max_dag_score, false)) AS removed_dag,
    count(*) FILTER (WHERE p.min_weaning_weight IS NOT NULL AND NOT coalesce(k.wt_wean >= p.min_weaning_weight, false)) AS removed_wean,
    count(*) FILTER (WHERE p.max_micron IS NOT NULL AND NOT coalesce(k.micron <= p.max_micron, false)) AS removed_micron,
    count(*) FILTER (WHERE coalesce(p.bse_pass_required, false) AND NOT coalesce(k.bse_pass, false)) AS removed_bse
FROM animal_kpis k CROSS JOIN selection_presets p
GROUP BY p.preset_name
