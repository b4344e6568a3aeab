-- uses: sheet_records
SELECT file_id, sheet_row,
    v['material'] AS material,
    v['last_issue']::DATE AS last_issue,
    v['last_consumption']::DATE AS last_consumption,
    v['last_movement']::DATE AS last_movement
FROM sheet_records
WHERE kind = 'movements'
