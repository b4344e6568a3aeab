-- uses: valued_orders
SELECT *,
    lag(unit_price_usd) OVER (PARTITION BY material ORDER BY po_date, po_no, po_item NULLS LAST)
        AS previous_price_usd,
    median(unit_price_usd) OVER (PARTITION BY material) AS median_price_usd,
    unit_price_usd / median_price_usd AS ratio_to_median
FROM (
    SELECT po_no, material, po_item, po_date,
        spend_usd::DOUBLE / ordered_qty::DOUBLE AS unit_price_usd
    FROM valued_orders
    WHERE material IS NOT NULL AND po_date IS NOT NULL AND spend_usd > 0 AND ordered_qty > 0
)
