-- uses: clean_postings
SELECT work_order, src_row, po_no, material, po_item, posting_date
FROM clean_postings
QUALIFY row_number() OVER (
    PARTITION BY work_order ORDER BY posting_date DESC NULLS LAST, src_row
) = 1
