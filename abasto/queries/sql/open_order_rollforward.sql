-- Every order line is held against every month.
-- uses: received_orders
SELECT currency, month_start, opening, ordered, received, closing, n_unvalued, booked_usd,
    ((sign(valued) * sign(month_rate) * (
        ((abs(valued) * 200000000)::HUGEINT + units) // (2 * units)
    ))::DECIMAL(35,0) * 0.01 - booked_usd)::DECIMAL(38,2) AS revaluation_usd
FROM (
    SELECT *,
        CASE currency WHEN 'PEN' THEN pen_per_usd WHEN 'EUR' THEN eur_per_usd ELSE 1 END AS month_rate,
        nullif(abs(month_rate)::DECIMAL(38,6) * 1000000, 0)::HUGEINT AS units
    FROM (
        SELECT currency, month_start,
            coalesce(sum(net_price) FILTER (enters < month_start AND leaves >= month_start), 0)
                AS opening,
            coalesce(sum(net_price) FILTER (enters = month_start), 0) AS ordered,
            coalesce(sum(net_price) FILTER (leaves = month_start), 0) AS received,
            coalesce(sum(net_price) FILTER (is_carried), 0) AS closing,
            count(*) FILTER (is_carried AND spend_usd IS NULL) AS n_unvalued,
            coalesce(sum(spend_usd) FILTER (is_carried), 0) AS booked_usd,
            coalesce(sum(net_price) FILTER (is_carried AND spend_usd IS NOT NULL), 0) AS valued
        FROM (
            SELECT currency, net_price, spend_usd,
                make_date(2021 + n // 12, n % 12 + 1, 1) AS month_start,
                date_trunc('month', po_date)::DATE AS enters,
                date_trunc('month', greatest(coalesce(first_receipt, DATE '9999-01-01'), po_date))::DATE
                    AS leaves,
                enters <= month_start AND leaves > month_start AS is_carried
            FROM received_orders, range(36) AS months(n)
            WHERE po_date IS NOT NULL AND net_price IS NOT NULL
        )
        GROUP BY ALL
    )
    LEFT JOIN monthly_rates ON rate_year = year(month_start) AND rate_month = month(month_start)
)
