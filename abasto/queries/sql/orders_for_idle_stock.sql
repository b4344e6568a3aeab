-- uses: valued_orders first_idle_rows
SELECT po_no, material, po_item, supplier, po_date, open_qty, open_usd, idle_days, stock_qty
FROM valued_orders JOIN first_idle_rows USING (material)
WHERE open_qty > 0 AND idle_status = 'inmovilizado'
