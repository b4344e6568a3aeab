-- Per supplier, the sorted values whose quantiles approx_receipt_percentiles estimates.
-- uses: order_lines clean_postings
SELECT supplier, list_sort(list(receipt_date - po_date)) AS days
FROM order_lines o
JOIN clean_postings p ON p.po_no = o.po_no
    AND p.material IS NOT DISTINCT FROM o.material AND p.po_item IS NOT DISTINCT FROM o.po_item
WHERE receipt_date IS NOT NULL AND po_date IS NOT NULL
GROUP BY supplier
