-- One row per data row of an accepted sheet, with its values by column name.
-- uses: sheet_values
SELECT file_id, kind, sheet_row, map(list(column_name), list(value)) AS v
FROM sheet_values
WHERE accepted
GROUP BY ALL
