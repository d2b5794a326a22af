-- Per line: source file, content hash, status and reasons (contract codes plus
-- 'unsupported_format' for files that are unlisted or of an unread type).
WITH h AS (
    SELECT u.record_id, u.file_id, f.file_name AS source_file,
           left(md5(concat_ws('|',
               coalesce(u.animal_id, ''), coalesce(u.sex, ''), coalesce(u.birth_date, ''), coalesce(u.sire_id, ''),
               coalesce(u.dam_id, ''), coalesce(u.mgmt_group, ''), coalesce(u.wt_birth, ''), coalesce(u.wt_100d, ''),
               coalesce(u.wt_wean, ''), coalesce(u.wt_200d, ''), coalesce(u.wt_300d, ''), coalesce(u.preg_scan, ''),
               coalesce(u.lambs_born, ''), coalesce(u.lambs_weaned, ''), coalesce(u.fec_count, ''),
               coalesce(u.footrot_score, ''), coalesce(u.dag_score, ''), coalesce(u.gfw, ''), coalesce(u.micron, ''),
               coalesce(u.staple_len, ''), coalesce(u.temperament, ''), coalesce(u.cull_flag, ''),
               coalesce(u.cull_reason, ''), coalesce(u.birth_type, ''), coalesce(u.rear_type, ''), coalesce(u.season, ''))), 16) AS row_hash,
           f.file_name IS NOT NULL
               AND lower(regexp_extract(regexp_extract(f.file_name, '([^/\\]*)$', 1), '(\.[^.]*)$', 1)) IN ('.csv', '.xlsx', '.xls', '.parquet') AS supported
    FROM animal_uploads u LEFT JOIN upload_files f USING (file_id)
),
r AS (
    SELECT h.record_id, h.file_id, h.source_file, h.row_hash,
           list_sort(list_distinct(CASE WHEN h.supported THEN v.violations ELSE list_append(v.violations, 'unsupported_format') END)) AS reasons
    FROM h JOIN row_contract_violations v USING (record_id)
)
SELECT record_id, file_id, source_file, row_hash,
       CASE WHEN len(reasons) = 0 THEN 'valid' ELSE 'quarantined' END AS status, reasons
FROM r
