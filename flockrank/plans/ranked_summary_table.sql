-- Ranked rams' count and score range, with pass and input counts.
SELECT count(*) FILTER (WHERE ram_rank IS NOT NULL) AS ranked_rams,
       avg(composite_score) FILTER (WHERE ram_rank IS NOT NULL) AS mean_score,
       min(composite_score) FILTER (WHERE ram_rank IS NOT NULL) AS min_score,
       max(composite_score) FILTER (WHERE ram_rank IS NOT NULL) AS max_score,
       count(*) AS passed,
       (SELECT count(*) FROM animal_kpis) AS evaluated
FROM selection_scored
