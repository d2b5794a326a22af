-- Presets with their settings and the five category weights as columns.
SELECT preset_name, description, window_days, normalization_method,
       weights.growth AS growth, weights.wool AS wool, weights.reproduction AS reproduction,
       weights.health AS health, weights.temperament AS temperament
FROM selection_presets
