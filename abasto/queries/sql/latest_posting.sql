-- uses: clean_postings
SELECT po_no, material, po_item, src_row, posting_date, receipt_date, invoice_date, approval_date,
    payment_terms, req_net_value, asset_no,
    CASE WHEN invoice_date IS NULL THEN 'SIN FACTURA' ELSE 'FACTURADO' END AS invoice_status
FROM clean_postings
QUALIFY row_number() OVER (
    PARTITION BY po_no, if(po_no IS NULL, NULL, material), if(po_no IS NULL, NULL, po_item)
    ORDER BY posting_date DESC NULLS LAST, src_row
) = 1
