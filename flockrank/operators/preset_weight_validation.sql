-- Weight sum, error codes, validity and normalized weights per preset.
WITH w AS (
    SELECT preset_name, normalization_method,
           weights.growth AS g, weights.wool AS wo, weights.reproduction AS r, weights.health AS h, weights.temperament AS t,
           weights.growth + weights.wool + weights.reproduction + weights.health + weights.temperament AS weight_sum
    FROM selection_presets
),
e AS (
    SELECT *, list_sort(list_filter([
        CASE WHEN g IS NULL OR wo IS NULL OR r IS NULL OR h IS NULL OR t IS NULL THEN 'null_weight' END,
        CASE WHEN abs(weight_sum - 1) > 0.001 THEN 'weights_sum' END,
        CASE WHEN coalesce(normalization_method IN ('percentile', 'zscore'), false) THEN NULL ELSE 'unknown_method' END
    ], lambda x: x IS NOT NULL)) AS errors
    FROM w
)
SELECT preset_name, weight_sum, len(errors) = 0 AS valid, errors,
       CASE WHEN weight_sum > 0 THEN g / weight_sum END AS norm_growth,
       CASE WHEN weight_sum > 0 THEN wo / weight_sum END AS norm_wool,
       CASE WHEN weight_sum > 0 THEN r / weight_sum END AS norm_reproduction,
       CASE WHEN weight_sum > 0 THEN h / weight_sum END AS norm_health,
       CASE WHEN weight_sum > 0 THEN t / weight_sum END AS norm_temperament
FROM e
