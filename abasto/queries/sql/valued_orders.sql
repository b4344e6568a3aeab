-- Live order lines in dollars, rounded to cents in whole-number arithmetic.
-- uses: order_lines monthly_rates
SELECT o.*,
    CASE currency WHEN 'PEN' THEN pen_per_usd WHEN 'EUR' THEN eur_per_usd ELSE 1 END AS rate,
    nullif(abs(rate)::DECIMAL(38,6) * 1000000, 0)::HUGEINT AS millionths,
    (sign(net_price) * sign(rate) * (
        ((abs(net_price)::DECIMAL(38,2) * 200000000)::HUGEINT + millionths) // (2 * millionths)
    ))::DECIMAL(35,0) * 0.01 AS spend_usd,
    (sign(open_value) * sign(rate) * (
        ((abs(open_value)::DECIMAL(38,2) * 200000000)::HUGEINT + millionths) // (2 * millionths)
    ))::DECIMAL(35,0) * 0.01 AS open_usd
FROM order_lines o
LEFT JOIN monthly_rates ON rate_year = year(po_date) AND rate_month = month(po_date)
WHERE po_deleted = ''
