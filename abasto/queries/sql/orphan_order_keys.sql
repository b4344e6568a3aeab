-- uses: clean_requisitions clean_po_lines clean_postings
SELECT po_no, material, po_item,
    count(*) FILTER (source = 1) AS n_requisitions,
    count(*) FILTER (source = 2) AS n_po_lines,
    count(*) FILTER (source = 3) AS n_postings
FROM (
    SELECT 1 AS source, po_no, material, req_po_item AS po_item FROM clean_requisitions
    UNION ALL SELECT 2, po_no, material, po_item FROM clean_po_lines
    UNION ALL SELECT 3, po_no, material, po_item FROM clean_postings
)
WHERE po_no IS NOT NULL
GROUP BY po_no, material, po_item
HAVING count(DISTINCT source) < 3
