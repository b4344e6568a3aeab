-- uses: sheet_columns
SELECT file_id, kind,
    coalesce(list(header ORDER BY header) FILTER (header IS NOT NULL AND cell_pos IS NULL), [])
        AS missing,
    count(cell_pos) = count(*) AS accepted
FROM (SELECT DISTINCT file_id, kind FROM sheet_rows)
LEFT JOIN sheet_columns USING (file_id, kind)
GROUP BY file_id, kind
