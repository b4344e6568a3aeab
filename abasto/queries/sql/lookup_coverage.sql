-- uses: requisition_lines composite_keys clean_stock clean_movements clean_idle_stock
-- uses: critical_codes
WITH lookup_rows AS (
    SELECT table_name, po_key AS key FROM composite_keys
    UNION ALL SELECT 'stock', material FROM clean_stock
    UNION ALL SELECT 'movements', material FROM clean_movements
    UNION ALL SELECT 'idle_stock', material FROM clean_idle_stock
    UNION ALL SELECT 'critical_parts', material FROM critical_codes
), probes AS (
    SELECT t.table_name, l.src_row,
        if(t.table_name IN ('postings', 'po_lines'), po_key, material) AS key
    FROM unnest(['postings', 'po_lines', 'stock', 'movements', 'idle_stock', 'critical_parts'])
        AS t(table_name)
    LEFT JOIN requisition_lines l ON true
    LEFT JOIN composite_keys k ON k.src_row = l.src_row AND k.table_name = 'requisitions'
), matched AS (
    SELECT p.*, count(r.key) AS matches
    FROM probes p LEFT JOIN lookup_rows r ON r.table_name = p.table_name AND r.key = p.key
    GROUP BY ALL
)
SELECT table_name,
    count(src_row) AS n_lines,
    count(src_row) FILTER (key IS NULL) AS n_null_key,
    count(key) FILTER (matches = 0) AS n_unmatched,
    count(*) FILTER (matches = 1) AS n_single,
    count(*) FILTER (matches > 1) AS n_multiple,
    max(matches) AS max_matches,
    (sum(matches) + n_null_key + n_unmatched)::BIGINT AS n_rows_joined
FROM matched
GROUP BY table_name
