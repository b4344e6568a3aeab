-- Valued order lines with their first and last receipt and their number of invoices.
-- uses: valued_orders clean_postings
SELECT o.*, min(receipt_date) AS first_receipt, max(receipt_date) AS last_receipt,
    count(invoice_date) AS n_invoices
FROM valued_orders o
LEFT JOIN clean_postings p ON p.po_no = o.po_no
    AND p.material IS NOT DISTINCT FROM o.material AND p.po_item IS NOT DISTINCT FROM o.po_item
GROUP BY ALL
