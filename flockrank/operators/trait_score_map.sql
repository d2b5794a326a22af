-- Per survivor, trait name -> value over the traits it has.
SELECT animal_id, map_from_entries(list_filter([
    {'k': 'adg_100_200d', 'v': adg_100_200d}, {'k': 'adg_200_300d', 'v': adg_200_300d},
    {'k': 'wt_200d_adj', 'v': wt_200d_adj}, {'k': 'wt_300d_adj', 'v': wt_300d_adj},
    {'k': 'gfw', 'v': gfw}, {'k': 'cfw', 'v': cfw}, {'k': 'micron_score', 'v': micron_score},
    {'k': 'staple_len_score', 'v': staple_len_score}, {'k': 'weaning_rate', 'v': weaning_rate},
    {'k': 'lambs_weaned', 'v': lambs_weaned}, {'k': 'pregnancy_success', 'v': pregnancy_success},
    {'k': 'fec_score', 'v': fec_score}, {'k': 'footrot_score', 'v': CAST(footrot_score AS DOUBLE)},
    {'k': 'dag_score', 'v': CAST(dag_score AS DOUBLE)}, {'k': 'temperament', 'v': CAST(temperament AS DOUBLE)}
], lambda e: e.v IS NOT NULL)) AS trait_scores
FROM selection_scored
