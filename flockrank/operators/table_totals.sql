-- Size and missingness of the typed upload table (29 columns).
WITH m AS (
    SELECT count(*) AS rows,
        sum((record_id IS NULL)::INT + (file_id IS NULL)::INT + (animal_id IS NULL)::INT + (sex IS NULL)::INT
          + (birth_date IS NULL)::INT + (sire_id IS NULL)::INT + (dam_id IS NULL)::INT + (mgmt_group IS NULL)::INT
          + (wt_birth IS NULL)::INT + (wt_100d IS NULL)::INT + (wt_wean IS NULL)::INT + (wt_200d IS NULL)::INT
          + (wt_300d IS NULL)::INT + (preg_scan IS NULL)::INT + (lambs_born IS NULL)::INT + (lambs_weaned IS NULL)::INT
          + (fec_count IS NULL)::INT + (footrot_score IS NULL)::INT + (dag_score IS NULL)::INT + (gfw IS NULL)::INT
          + (micron IS NULL)::INT + (staple_len IS NULL)::INT + (temperament IS NULL)::INT + (cull_flag IS NULL)::INT
          + (cull_reason IS NULL)::INT + (birth_type IS NULL)::INT + (rear_type IS NULL)::INT + (season IS NULL)::INT
          + (received_at IS NULL)::INT) AS missing_cells
    FROM coerce_to_schema
)
SELECT rows, 29 AS columns, missing_cells, 100.0 * missing_cells / (rows * 29) AS missing_pct FROM m
