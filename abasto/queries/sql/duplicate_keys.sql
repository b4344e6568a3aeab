-- uses: keyed_rows
SELECT table_name, key_values, count(*) AS n_rows, count(DISTINCT content) AS n_versions,
    min(src_row) AS first_row, max(src_row) AS last_row
FROM keyed_rows
WHERE NOT is_missing
GROUP BY table_name, key_values
HAVING count(*) > 1
