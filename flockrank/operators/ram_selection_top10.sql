-- Surviving rams ranked among themselves; the best ten recommended, ties included.
SELECT animal_id, composite_score, ram_rank AS rank, selection_recommended
FROM selection_scored WHERE ram_rank IS NOT NULL
