-- uses: valued_orders
SELECT po_no, material, po_item, supplier, po_date, currency, spend_usd, open_usd
FROM valued_orders
