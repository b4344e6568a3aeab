-- uses: corrections
SELECT table_name, src_row, requester, coalesce(user_id, requester) AS requester_corrected,
    user_id IS NOT NULL AS matched
FROM (
    SELECT 'requisitions' AS table_name, src_row, requester FROM clean_requisitions
    UNION ALL SELECT 'po_lines', src_row, requester FROM clean_po_lines
    UNION ALL SELECT 'postings', src_row, requester FROM clean_postings
) LEFT JOIN corrections USING (requester)
