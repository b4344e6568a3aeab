-- uses: clean_po_lines
SELECT *,
    CASE WHEN po_deletion_flag = 'L' THEN 'OC.BORRADA' ELSE '' END AS po_deleted,
    CASE WHEN open_qty <= 0 THEN 'CONCLUIDO' ELSE 'PENDIENTE' END AS delivery_status
FROM clean_po_lines
WHERE po_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY po_no, material, po_item ORDER BY src_row) = 1
