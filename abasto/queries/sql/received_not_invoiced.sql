-- uses: received_orders
SELECT po_no, material, po_item, supplier, spend_usd, first_receipt, last_receipt,
    (DATE '2024-01-01' - first_receipt)::INTEGER AS waiting_days
FROM received_orders
WHERE first_receipt IS NOT NULL AND n_invoices = 0
