SELECT batch_id, any_value(n_files) AS n_files,
    coalesce(list(kind ORDER BY kind) FILTER (first_at IS NULL), []) AS missing_kinds,
    CASE WHEN count(first_at) = 9 THEN max(first_at) END AS ready_at
FROM (
    SELECT batch_id, count(*) AS n_files, unnest([
        'critical_parts', 'fx_rates', 'idle_stock', 'movements', 'po_lines', 'postings',
        'requisitions', 'stock', 'work_orders'
    ]) AS kind
    FROM uploads GROUP BY batch_id
)
LEFT JOIN (
    SELECT batch_id, kind, min(uploaded_at) AS first_at
    FROM uploads WHERE lower(file_name) LIKE '%.xlsx' GROUP BY ALL
) USING (batch_id, kind)
GROUP BY batch_id
