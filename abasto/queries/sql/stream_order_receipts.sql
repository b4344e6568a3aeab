-- uses: clean_po_lines clean_postings
SELECT o.src_row AS order_row, p.src_row AS posting_row, o.po_no, supplier,
    (receipt_date - po_date)::INTEGER AS lead_days
FROM clean_po_lines o
JOIN clean_postings p ON p.po_no = o.po_no
    AND p.material IS NOT DISTINCT FROM o.material AND p.po_item IS NOT DISTINCT FROM o.po_item
WHERE receipt_date - po_date BETWEEN 0 AND 60
