-- uses: valued_orders critical_codes stock_by_material
SELECT material, any_value(supplier) AS supplier, count(DISTINCT po_no) AS n_orders,
    coalesce(sum(spend_usd), 0) AS spend_usd, max(po_date) AS last_po_date,
    coalesce(any_value(free_qty), 0) AS free_qty
FROM valued_orders o LEFT JOIN stock_by_material USING (material)
WHERE material IN (FROM critical_codes) AND o.supplier IS NOT NULL
GROUP BY material
HAVING count(DISTINCT o.supplier) = 1 AND n_orders > 1
