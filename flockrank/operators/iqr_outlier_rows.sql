-- Lines whose 300-day weight lies outside its 1.5 IQR fences.
WITH q AS (
    SELECT quantile_cont(wt_300d, 0.25) AS q1, quantile_cont(wt_300d, 0.75) AS q3 FROM coerce_to_schema
),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT record_id, animal_id, wt_300d AS value, lower, upper
FROM coerce_to_schema CROSS JOIN f
WHERE wt_300d < lower OR wt_300d > upper
