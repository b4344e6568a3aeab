-- Valued order lines with the work order of their latest posting that names one.
-- uses: valued_orders clean_postings
SELECT o.*, work_order
FROM valued_orders o
JOIN clean_postings p ON p.po_no = o.po_no
    AND p.material IS NOT DISTINCT FROM o.material AND p.po_item IS NOT DISTINCT FROM o.po_item
WHERE work_order IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY o.src_row ORDER BY posting_date DESC NULLS LAST, p.src_row
) = 1
