-- uses: clean_requisitions stock_by_material first_idle_rows critical_codes
SELECT * FROM (
    SELECT r.src_row, req_no, material, requested_qty, coalesce(s.free_qty, 0) AS free_qty,
        CASE
            WHEN material IN (FROM critical_codes) AND coalesce(s.free_qty, 0) <= 0
                THEN 'critical_stockout'
            WHEN idle_status = 'inmovilizado' THEN 'idle'
            WHEN requested_qty > 0 AND requested_qty <= s.free_qty THEN 'in_stock'
        END AS alert
    FROM clean_requisitions r
    LEFT JOIN stock_by_material s USING (material)
    LEFT JOIN first_idle_rows USING (material)
    WHERE material IS NOT NULL AND lower(req_deletion_flag) IS DISTINCT FROM 'true'
)
WHERE alert IS NOT NULL
