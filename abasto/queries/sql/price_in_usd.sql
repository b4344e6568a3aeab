-- uses: line_order_facts monthly_rates
SELECT l.src_row, year(po_date)::INTEGER AS po_year, month(po_date)::INTEGER AS po_month,
    CASE currency WHEN 'PEN' THEN pen_per_usd WHEN 'EUR' THEN eur_per_usd ELSE 1 END AS fx_rate,
    net_price::DOUBLE / nullif(fx_rate, 0)::DOUBLE AS price_usd
FROM line_order_facts l
LEFT JOIN monthly_rates ON rate_year = year(po_date) AND rate_month = month(po_date)
