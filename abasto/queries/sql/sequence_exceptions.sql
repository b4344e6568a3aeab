-- uses: order_lines requisition_lines clean_postings
WITH requests AS (
    SELECT po_no, material, req_po_item, min(req_date) AS req_date
    FROM requisition_lines GROUP BY ALL
), gaps AS (
    SELECT o.po_no, o.material, o.po_item, supplier,
        req_date - po_date AS ordered_before_request,
        max(po_date - approval_date) AS approved_before_order,
        max(po_date - receipt_date) AS received_before_order,
        min(approval_date) - min(receipt_date) AS received_before_approval,
        min(receipt_date) - min(invoice_date) AS invoiced_before_receipt
    FROM order_lines o
    LEFT JOIN requests r ON r.po_no = o.po_no
        AND (r.material, r.req_po_item) IS NOT DISTINCT FROM (o.material, o.po_item)
    LEFT JOIN clean_postings p ON p.po_no = o.po_no
        AND (p.material, p.po_item) IS NOT DISTINCT FROM (o.material, o.po_item)
    WHERE po_deleted = ''
    GROUP BY ALL
)
SELECT * REPLACE (days_early::INTEGER AS days_early)
FROM (UNPIVOT gaps ON COLUMNS('before') INTO NAME finding VALUE days_early)
WHERE days_early > 0
