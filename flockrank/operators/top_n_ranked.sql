-- The first 20 survivors by rank, ties broken by tag.
SELECT animal_id, composite_score, rank FROM selection_scored ORDER BY rank, animal_id LIMIT 20
