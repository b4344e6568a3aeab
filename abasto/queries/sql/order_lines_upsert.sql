-- uses: order_lines order_changes
SELECT * EXCLUDE (src_row, po_deleted, delivery_status, sheet_row),
    CASE
        WHEN file_id IS NULL THEN 'kept'
        WHEN count(src_row) OVER line > 0 THEN 'replaced'
        ELSE 'inserted'
    END AS outcome
FROM (FROM order_lines UNION ALL BY NAME FROM order_changes)
WINDOW line AS (PARTITION BY po_no, material, po_item)
QUALIFY row_number() OVER (line ORDER BY file_id DESC NULLS LAST, sheet_row DESC) = 1
