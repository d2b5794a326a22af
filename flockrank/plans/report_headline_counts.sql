-- Rams, culls and ram retention for the report.
WITH s AS (
    SELECT count(*) FILTER (WHERE ram_rank IS NOT NULL) AS rams, count(*) FILTER (WHERE cull_recommended) AS culls
    FROM selection_scored
)
SELECT rams, culls, CASE WHEN rams > 0 THEN 100.0 * (rams - culls) / rams END AS retention_pct FROM s
