-- Category scores of the best-ranked survivor (ties: smallest tag).
WITH best AS (
    SELECT * FROM selection_scored ORDER BY rank, animal_id LIMIT 1
)
SELECT 'growth' AS category, animal_id, growth_score AS score FROM best
UNION ALL SELECT 'wool', animal_id, wool_score FROM best
UNION ALL SELECT 'reproduction', animal_id, reproduction_score FROM best
UNION ALL SELECT 'health', animal_id, health_score FROM best
UNION ALL SELECT 'temperament', animal_id, temperament_score FROM best
