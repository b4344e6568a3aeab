-- uses: requisition_lines line_order_facts commitment_type pickup_cost stock_by_material
SELECT material, count(*) OVER (PARTITION BY material) AS n_lines, src_row, po_date, free_qty,
    p.pickup_cost AS exposure_usd,
    coalesce(sum(p.pickup_cost) OVER (PARTITION BY material), 0) AS summed_line_cost
FROM requisition_lines
JOIN line_order_facts USING (src_row)
JOIN commitment_type USING (src_row)
JOIN pickup_cost p USING (src_row)
JOIN stock_by_material USING (material)
WHERE commitment = 'COMPRA POR RETIRAR'
QUALIFY row_number() OVER (PARTITION BY material ORDER BY po_date DESC NULLS LAST, src_row) = 1
