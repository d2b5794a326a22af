-- Per preset and animal: sum of value * weight over the preset's listed traits
-- that have a value, divided by the total of all its trait weights (0 when 0).
WITH tw AS (
    SELECT preset_name, t.trait AS trait, coalesce(t.weight, 0) AS weight
    FROM (SELECT preset_name, unnest(trait_weights) AS t FROM selection_presets)
),
totals AS (
    SELECT p.preset_name, coalesce(sum(coalesce(t.weight, 0)), 0) AS w_total
    FROM selection_presets p LEFT JOIN (SELECT preset_name, unnest(trait_weights) AS t FROM selection_presets) x USING (preset_name)
    GROUP BY p.preset_name
),
vals AS (
    SELECT animal_id, trait, value FROM (
        SELECT animal_id, CAST(COLUMNS(* EXCLUDE (animal_id, record_id, file_id, sex, birth_date, sire_id, dam_id, mgmt_group,
                                                 cull_reason, birth_type, rear_type, season, received_at, contemporary_group)) AS DOUBLE)
        FROM animal_kpis
    ) UNPIVOT (value FOR trait IN (COLUMNS(* EXCLUDE (animal_id))))
),
sums AS (
    SELECT tw.preset_name, v.animal_id, sum(v.value * tw.weight) AS s
    FROM tw JOIN vals v USING (trait)
    GROUP BY tw.preset_name, v.animal_id
)
SELECT t.preset_name, k.animal_id,
       CASE WHEN t.w_total <> 0 THEN coalesce(s.s, 0) / t.w_total ELSE 0.0 END AS trait_composite
FROM totals t CROSS JOIN (SELECT animal_id FROM animal_kpis) k
LEFT JOIN sums s ON s.preset_name = t.preset_name AND s.animal_id = k.animal_id
