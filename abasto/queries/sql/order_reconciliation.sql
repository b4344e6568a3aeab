-- uses: order_lines requisition_lines latest_posting
SELECT o.po_no, o.material, o.po_item, ordered_qty, requested_qty, net_price, req_net_value,
    coalesce(n_receipts > 0, false) AS received,
    coalesce(n_invoices > 0, false) AS invoiced,
    [finding FOR finding IN [
        if(requested_qty <> ordered_qty, 'quantity_differs', NULL),
        if(req_net_value <> net_price, 'value_differs', NULL),
        if(po_deleted = '' AND delivery_status = 'PENDIENTE' AND n_live = 0, 'request_deleted', NULL),
        if(po_deleted = '' AND delivery_status = 'CONCLUIDO' AND NOT received,
            'closed_not_received', NULL),
        if(invoiced AND NOT received, 'invoiced_not_received', NULL),
        if(po_deleted <> '' AND invoiced, 'deleted_but_invoiced', NULL)
    ] IF finding IS NOT NULL] AS findings
FROM order_lines o
LEFT JOIN (
    SELECT po_no, material, req_po_item, count(*) FILTER (req_deleted = '') AS n_live,
        sum(requested_qty) FILTER (req_deleted = '') AS requested_qty
    FROM requisition_lines GROUP BY ALL
) r ON r.po_no = o.po_no AND r.material IS NOT DISTINCT FROM o.material
    AND req_po_item IS NOT DISTINCT FROM o.po_item
LEFT JOIN latest_posting l ON l.po_no = o.po_no AND l.material IS NOT DISTINCT FROM o.material
    AND l.po_item IS NOT DISTINCT FROM o.po_item
LEFT JOIN (
    SELECT po_no, material, po_item, count(receipt_date) AS n_receipts,
        count(invoice_date) AS n_invoices
    FROM clean_postings GROUP BY ALL
) p ON p.po_no = o.po_no AND p.material IS NOT DISTINCT FROM o.material
    AND p.po_item IS NOT DISTINCT FROM o.po_item
