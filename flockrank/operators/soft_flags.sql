-- Soft flags of the balanced preset's survivors.
SELECT animal_id, coalesce(wt_200d < 40, false) AS soft_filter_200d, coalesce(wt_300d < 50, false) AS soft_filter_300d,
       coalesce(weaning_rate < 0.5, false) AS soft_filter_weaning
FROM selection_scored
