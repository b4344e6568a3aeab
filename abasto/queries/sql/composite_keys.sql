-- uses: clean_requisitions clean_po_lines clean_postings
SELECT table_name, src_row,
    CASE WHEN table_name = 'requisitions'
        THEN sha256(to_json([req_no::VARCHAR, material, req_item::VARCHAR])::VARCHAR)
    END AS req_key,
    CASE WHEN po_no IS NOT NULL
        THEN sha256(to_json([po_no::VARCHAR, material, po_item::VARCHAR])::VARCHAR)
    END AS po_key
FROM (
    SELECT 'requisitions' AS table_name, *, req_po_item AS po_item FROM clean_requisitions
    UNION ALL BY NAME SELECT 'po_lines' AS table_name, * FROM clean_po_lines
    UNION ALL BY NAME SELECT 'postings' AS table_name, * FROM clean_postings
)
