-- uses: codes
SELECT table_name, column_name, raw_code, code, count(*) AS n_rows
FROM (
    SELECT 'requisitions' AS table_name, 'material' AS column_name, material AS raw_code
    FROM requisitions
    UNION ALL SELECT 'postings', 'material', material FROM postings
    UNION ALL SELECT 'postings', 'work_order', work_order FROM postings
    UNION ALL SELECT 'po_lines', 'material', material FROM po_lines
    UNION ALL SELECT 'work_orders', 'work_order', work_order FROM work_orders
    UNION ALL SELECT 'stock', 'material', material FROM stock
    UNION ALL SELECT 'movements', 'material', material FROM movements
    UNION ALL SELECT 'critical_parts', 'material', material FROM critical_parts
    UNION ALL SELECT 'idle_stock', 'material', material FROM idle_stock
) JOIN codes ON raw = raw_code
GROUP BY ALL
