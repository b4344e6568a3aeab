-- uses: requisition_lines clean_postings
SELECT l.src_row AS line_row, p.src_row AS posting_row,
    CASE WHEN p.src_row IS NOT NULL THEN row_number() OVER in_time END AS seq,
    posting_date, receipt_date, invoice_date,
    (posting_date - lag(posting_date) OVER in_time)::INTEGER AS days_since_previous
FROM requisition_lines l
LEFT JOIN clean_postings p ON p.po_no = l.po_no
    AND p.material IS NOT DISTINCT FROM l.material AND p.po_item IS NOT DISTINCT FROM l.req_po_item
WINDOW in_time AS (PARTITION BY l.src_row ORDER BY posting_date NULLS LAST, p.src_row)
