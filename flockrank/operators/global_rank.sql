-- Competition rank of every survivor by composite score.
SELECT animal_id, composite_score, rank FROM selection_scored
