-- uses: clean_postings
SELECT po_no, material, po_item, src_row, posting_date, invoice_date,
    if(invoice_date IS NULL, 'SIN FACTURA', 'FACTURADO') AS invoice_status,
    max(receipt_date) OVER line AS last_receipt,
    if(last_receipt IS NULL, 'SIN HES/EM', 'ACEPTADO') AS receipt_status,
    count(*) OVER line AS n_postings
FROM clean_postings
WHERE po_no IS NOT NULL
WINDOW line AS (PARTITION BY po_no, material, po_item)
QUALIFY row_number() OVER (line ORDER BY posting_date DESC NULLS LAST, src_row) = 1
