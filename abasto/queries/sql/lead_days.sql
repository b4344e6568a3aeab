-- The true lead times that lead_time_model learns from and predicts.
-- uses: received_orders
SELECT po_date >= DATE '2023-01-01' AS is_new, po_no, material, po_item,
    CASE WHEN first_receipt >= po_date THEN first_receipt - po_date END AS lead_days
FROM received_orders
WHERE po_date IS NOT NULL
