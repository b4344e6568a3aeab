-- uses: requisition_lines stock_by_material
SELECT src_row, material, requested_qty,
    (least(supply, so_far) - least(supply, so_far - requested_qty))::DECIMAL(18,3) AS covered_qty,
    (requested_qty - covered_qty)::DECIMAL(18,3) AS to_buy_qty
FROM (
    SELECT *, greatest(coalesce(free_qty, 0), 0) AS supply,
        sum(requested_qty) OVER (PARTITION BY material ORDER BY req_date NULLS LAST, src_row)
            AS so_far
    FROM requisition_lines LEFT JOIN stock_by_material USING (material)
    WHERE material IS NOT NULL AND po_no IS NULL AND req_deleted = '' AND requested_qty > 0
)
