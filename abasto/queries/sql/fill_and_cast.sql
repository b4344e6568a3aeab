-- uses: sheet_values
SELECT file_id, sheet_row, v['work_order'] AS work_order, v['posting_date']::DATE AS posting_date,
    v['receipt_date']::DATE AS receipt_date, v['approval_date']::DATE AS approval_date,
    v['req_net_value']::DECIMAL(18,2) AS req_net_value
FROM (
    SELECT file_id, sheet_row, map(list(column_name), list(CASE
        WHEN cell_pos IS NULL OR cell IS NOT NULL THEN value
        WHEN type = 'string' THEN 'Unknown'
        WHEN type = 'date' THEN '1970-01-01'
        ELSE '0'
    END)) AS v
    FROM sheet_values
    WHERE kind = 'postings'
    GROUP BY ALL
)
