-- The series that price_level_shifts cuts into periods.
-- uses: unit_price_history
SELECT material, date_trunc('month', po_date)::DATE AS month, median(unit_price_usd) AS price
FROM unit_price_history
GROUP BY ALL
