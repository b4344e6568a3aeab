-- Where each sheet has each column of its extract; null if it lacks the header.
-- uses: sheet_fields standardize_headers
SELECT file_id, kind, column_name, type, header, min(cell_pos) AS cell_pos
FROM (SELECT DISTINCT file_id, kind FROM sheet_rows)
JOIN sheet_fields USING (kind)
LEFT JOIN standardize_headers USING (file_id, kind, header)
GROUP BY ALL
