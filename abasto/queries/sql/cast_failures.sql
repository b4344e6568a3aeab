-- uses: sheet_values
SELECT file_id, kind, column_name, count(*) AS n_values,
    count(*) FILTER (value IS NULL) AS n_failed,
    min(sheet_row) FILTER (value IS NULL) AS first_row,
    arg_min(cell, sheet_row) FILTER (value IS NULL) AS first_cell
FROM sheet_values
WHERE accepted AND cell IS NOT NULL
GROUP BY file_id, kind, column_name
HAVING n_failed > 0
