-- uses: order_lines monthly_rates
WITH usable AS (
    SELECT 'PEN' AS currency, rate_year, rate_month, pen_per_usd AS rate
    FROM monthly_rates WHERE pen_per_usd <> 0
    UNION ALL
    SELECT 'EUR', rate_year, rate_month, eur_per_usd FROM monthly_rates WHERE eur_per_usd <> 0
), months AS (
    SELECT currency, year(po_date)::INTEGER AS po_year, month(po_date)::INTEGER AS po_month,
        count(*) AS n_lines, coalesce(sum(net_price), 0) AS net_price
    FROM order_lines
    WHERE po_date IS NOT NULL AND currency IN ('PEN', 'EUR')
    GROUP BY ALL
)
SELECT m.*, rate_year AS earlier_year, rate_month AS earlier_month, rate AS earlier_rate
FROM months m
ASOF LEFT JOIN usable u ON u.currency = m.currency
    AND po_year::BIGINT * 12 + po_month >= rate_year::BIGINT * 12 + rate_month
WHERE rate IS NULL OR rate_year <> po_year OR rate_month <> po_month
