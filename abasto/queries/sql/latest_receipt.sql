-- uses: clean_postings
SELECT po_no, material, po_item, src_row, receipt_date, posting_date, invoice_date,
    CASE WHEN receipt_date IS NULL THEN 'SIN HES/EM' ELSE 'ACEPTADO' END AS receipt_status
FROM clean_postings
QUALIFY row_number() OVER (
    PARTITION BY po_no, if(po_no IS NULL, NULL, material), if(po_no IS NULL, NULL, po_item)
    ORDER BY receipt_date DESC NULLS LAST, src_row
) = 1
