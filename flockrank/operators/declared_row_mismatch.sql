-- Files whose declared line count differs from the lines received.
SELECT f.file_id, f.declared_rows, coalesce(r.n, 0) AS received_lines, coalesce(r.n, 0) - f.declared_rows AS difference
FROM upload_files f
LEFT JOIN (SELECT file_id, count(*) AS n FROM animal_uploads GROUP BY file_id) r USING (file_id)
WHERE f.declared_rows IS NOT NULL AND coalesce(r.n, 0) <> f.declared_rows
