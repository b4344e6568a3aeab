-- uses: received_orders
WITH offers AS (
    SELECT material, supplier, count(*) AS n_lines,
        ((sum(spend_usd) * 20000000)::HUGEINT + (sum(ordered_qty) * 1000)::HUGEINT)
            // (sum(ordered_qty) * 2000)::HUGEINT AS price,
        median((first_receipt - po_date)::DOUBLE) FILTER (first_receipt >= po_date) AS lead_days,
        coalesce(lead_days, 'infinity') AS days,
        count(*) FILTER (delivery_status = 'CONCLUIDO') / count(*) AS fill_rate
    FROM received_orders
    WHERE material IS NOT NULL AND supplier IS NOT NULL AND po_date IS NOT NULL
        AND spend_usd > 0 AND ordered_qty > 0
    GROUP BY material, supplier
)
SELECT a.material, a.supplier, a.n_lines,
    (a.price::DECIMAL(33,0) * 0.0001)::DECIMAL(38,4) AS unit_price_usd, a.lead_days, a.fill_rate,
    count(b.supplier) = 0 AS shortlisted,
    first(b.supplier ORDER BY b.price, b.days, b.fill_rate DESC, b.supplier) AS switch_to
FROM offers a
LEFT JOIN offers b ON b.material = a.material
    AND b.price <= a.price AND b.days <= a.days AND b.fill_rate >= a.fill_rate
    AND (b.price < a.price OR b.days < a.days OR b.fill_rate > a.fill_rate)
GROUP BY ALL
