SELECT file_id, batch_id, kind, file_name,
    CASE
        WHEN octet_length(payload) = 0 THEN 'empty'
        WHEN lower(file_name) LIKE '%.xlsx' THEN 'workbook'
        ELSE 'not_workbook'
    END AS content,
    min(file_id) OVER (PARTITION BY kind, payload) AS first_file_id
FROM uploads
QUALIFY file_id <> first_file_id
