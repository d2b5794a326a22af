-- Animals failing each applied hard rule of the balanced preset, counted on the
-- whole input; rules removing nobody are not listed.
WITH p AS (SELECT * FROM selection_presets WHERE preset_name = 'balanced'),
counts AS (
    SELECT
        count(*) FILTER (WHERE p.min_birth_weight IS NOT NULL AND NOT coalesce(k.wt_birth >= p.min_birth_weight, false)) AS birth,
        count(*) FILTER (WHERE p.max_footrot_score IS NOT NULL AND NOT coalesce(k.footrot_score <= p.max_footrot_score, false)) AS footrot,
        count(*) FILTER (WHERE p.max_dag_score IS NOT NULL AND NOT coalesce(k.dag_score <= p.max_dag_score, false)) AS dag,
        count(*) FILTER (WHERE p.min_weaning_weight IS NOT NULL AND NOT coalesce(k.wt_wean >= p.min_weaning_weight, false)) AS wean,
        count(*) FILTER (WHERE p.max_micron IS NOT NULL AND NOT coalesce(k.micron <= p.max_micron, false)) AS micron,
        count(*) FILTER (WHERE coalesce(p.bse_pass_required, false) AND NOT coalesce(k.bse_pass, false)) AS bse
    FROM animal_kpis k CROSS JOIN p
)
SELECT rule, removed FROM (
    UNPIVOT counts ON birth, footrot, dag, wean, micron, bse INTO NAME rule VALUE removed
) WHERE removed > 0
