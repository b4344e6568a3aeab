-- uses: requisition_lines latest_posting latest_receipt
SELECT l.src_row, p.posting_date, p.receipt_date, p.invoice_date, approval_date, payment_terms,
    req_net_value, asset_no,
    coalesce(invoice_status, 'SIN OC') AS invoice_status,
    coalesce(receipt_status, 'SIN OC') AS receipt_status,
    CASE
        WHEN l.po_no IS NULL THEN 'SIN OC'
        WHEN p.posting_date IS NULL THEN 'CON OC NO CONTAB'
        ELSE 'CONTABILIZADO'
    END AS accounting_status
FROM requisition_lines l
LEFT JOIN latest_posting p ON p.po_no = l.po_no
    AND p.material IS NOT DISTINCT FROM l.material AND p.po_item IS NOT DISTINCT FROM l.req_po_item
LEFT JOIN latest_receipt r ON r.po_no = l.po_no
    AND r.material IS NOT DISTINCT FROM l.material AND r.po_item IS NOT DISTINCT FROM l.req_po_item
