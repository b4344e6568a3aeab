-- uses: keyed_rows idle_stock_report
SELECT table_name,
    count(src_row) AS n_rows,
    count(*) FILTER (is_missing) AS n_missing,
    count(DISTINCT key_values) FILTER (NOT is_missing) AS n_keys,
    count(DISTINCT key_values) FILTER (NOT is_missing AND copies > 1) AS n_repeated,
    n_rows - n_keys AS surplus,
    n_repeated = 0 AS passed
FROM unnest(['requisitions', 'po_lines', 'work_orders', 'movements', 'idle_stock', 'fx_rates'])
    AS t(table_name)
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY table_name, key_values) AS copies
    FROM keyed_rows
    WHERE table_name <> 'idle_stock' OR src_row IN (SELECT src_row FROM idle_stock_report)
) USING (table_name)
GROUP BY table_name
