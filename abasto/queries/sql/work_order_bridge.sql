-- uses: requisition_lines latest_per_work_order first_work_orders
SELECT l.src_row, p.work_order, work_center, location_name, object_name, equipment
FROM requisition_lines l
LEFT JOIN latest_per_work_order p ON p.po_no = l.po_no
    AND p.material IS NOT DISTINCT FROM l.material AND p.po_item IS NOT DISTINCT FROM l.req_po_item
    AND p.work_order IS NOT NULL
LEFT JOIN first_work_orders w ON w.work_order = p.work_order
QUALIFY row_number() OVER (
    PARTITION BY l.src_row ORDER BY posting_date DESC NULLS LAST, p.src_row
) = 1
