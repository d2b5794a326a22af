-- Survivor share, kept share and ram retention of the balanced run.
WITH s AS (
    SELECT count(*) AS survivors, count(*) FILTER (WHERE ram_rank IS NOT NULL) AS rams,
           count(*) FILTER (WHERE cull_recommended) AS culls
    FROM selection_scored
),
t AS (SELECT count(*) AS total FROM animal_kpis)
SELECT CASE WHEN total > 0 THEN survivors / total END AS survivor_share,
       1 - CASE WHEN survivors > 0 THEN culls / survivors END AS kept_share,
       CASE WHEN rams > 0 THEN (rams - culls) / rams END AS ram_retention
FROM t CROSS JOIN s
