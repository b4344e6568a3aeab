-- uses: requisition_lines commitment_type latest_unit_price stock_by_material
SELECT l.src_row, unit_price_usd,
    CASE WHEN commitment = 'COMPRA POR RETIRAR' THEN unit_price_usd * free_qty::DOUBLE END
        AS pickup_cost
FROM requisition_lines l
JOIN commitment_type c ON c.src_row = l.src_row
LEFT JOIN latest_unit_price USING (description)
LEFT JOIN stock_by_material USING (material)
