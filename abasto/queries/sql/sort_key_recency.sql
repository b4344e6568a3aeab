-- uses: composite_keys
SELECT src_row, po_key, posting_date,
    row_number() OVER (ORDER BY po_key NULLS LAST, posting_date DESC NULLS LAST, src_row)
        AS sort_pos
FROM postings JOIN composite_keys USING (src_row)
WHERE table_name = 'postings'
