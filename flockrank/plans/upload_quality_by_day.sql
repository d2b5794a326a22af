-- Lines, valid and quarantined lines per UTC day of arrival.
SELECT CAST(timezone('UTC', u.received_at) AS DATE) AS received_day, count(*) AS lines,
       count(*) FILTER (WHERE i.status = 'valid') AS valid_lines,
       count(*) FILTER (WHERE i.status = 'quarantined') AS quarantined_lines
FROM ingest_uploads i JOIN animal_uploads u USING (record_id)
GROUP BY 1
