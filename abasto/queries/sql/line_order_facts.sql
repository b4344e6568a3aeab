-- uses: requisition_lines order_lines
SELECT l.src_row, po_item, supplier, release_strategy, release_state, po_date, ordered_qty,
    open_qty, open_value, net_price, currency,
    coalesce(po_deleted, '') AS po_deleted,
    coalesce(delivery_status, 'PENDIENTE') AS delivery_status
FROM requisition_lines l
LEFT JOIN order_lines o ON o.po_no = l.po_no
    AND o.material IS NOT DISTINCT FROM l.material AND o.po_item IS NOT DISTINCT FROM l.req_po_item
