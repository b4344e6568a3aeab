-- uses: received_orders
SELECT supplier,
    count(*) AS n_lines,
    count(DISTINCT po_no) AS n_orders,
    count(*) FILTER (delivery_status = 'PENDIENTE') AS n_pending,
    coalesce(sum(spend_usd), 0) AS spend_usd,
    count(first_receipt - po_date) AS n_timed,
    median((first_receipt - po_date)::DOUBLE) AS median_lead_days,
    max(first_receipt - po_date)::INTEGER AS max_lead_days
FROM received_orders
GROUP BY supplier
