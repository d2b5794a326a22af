-- Per file: lines, valid, quarantined and repeated lines, and the quarantined share.
SELECT file_id, any_value(source_file) AS file_name, count(*) AS lines,
       count(*) FILTER (WHERE status = 'valid') AS valid_lines,
       count(*) FILTER (WHERE status = 'quarantined') AS quarantined_lines,
       count(*) - count(DISTINCT row_hash) AS repeated_lines,
       count(*) FILTER (WHERE status = 'quarantined') / count(*) AS share_quarantined
FROM ingest_uploads
GROUP BY file_id
