-- Reader per uploaded file from the suffix of its last path segment.
WITH s AS (
    SELECT file_id, file_name,
           lower(regexp_extract(regexp_extract(file_name, '([^/\\]*)$', 1), '(\.[^.]*)$', 1)) AS suffix
    FROM upload_files
)
SELECT file_id, file_name, suffix,
       CASE suffix WHEN '.csv' THEN 'csv' WHEN '.xlsx' THEN 'excel' WHEN '.xls' THEN 'excel'
                   WHEN '.parquet' THEN 'parquet' END AS reader,
       CASE WHEN suffix IN ('.csv', '.xlsx', '.xls', '.parquet') THEN NULL
            ELSE 'Unsupported file format: ' || suffix END AS error
FROM s
