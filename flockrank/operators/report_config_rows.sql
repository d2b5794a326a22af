-- The balanced preset as (setting, text value) rows.
WITH p AS (SELECT * FROM selection_presets WHERE preset_name = 'balanced')
SELECT 'preset_name' AS setting, preset_name AS value FROM p
UNION ALL SELECT 'window_days', CAST(window_days AS VARCHAR) FROM p
UNION ALL SELECT 'normalization_method', normalization_method FROM p
UNION ALL SELECT 'min_birth_weight', CAST(min_birth_weight AS VARCHAR) FROM p
UNION ALL SELECT 'max_footrot_score', CAST(max_footrot_score AS VARCHAR) FROM p
UNION ALL SELECT 'max_dag_score', CAST(max_dag_score AS VARCHAR) FROM p
UNION ALL SELECT 'min_weaning_weight', CAST(min_weaning_weight AS VARCHAR) FROM p
UNION ALL SELECT 'max_micron', CAST(max_micron AS VARCHAR) FROM p
UNION ALL SELECT 'bse_pass_required', CAST(bse_pass_required AS VARCHAR) FROM p
UNION ALL SELECT 'weight_growth', CAST(weights.growth AS VARCHAR) FROM p
UNION ALL SELECT 'weight_wool', CAST(weights.wool AS VARCHAR) FROM p
UNION ALL SELECT 'weight_reproduction', CAST(weights.reproduction AS VARCHAR) FROM p
UNION ALL SELECT 'weight_health', CAST(weights.health AS VARCHAR) FROM p
UNION ALL SELECT 'weight_temperament', CAST(weights.temperament AS VARCHAR) FROM p
