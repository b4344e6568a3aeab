-- Tries every rule on every work order.
-- uses: clean_postings spare_kits stock_by_material
SELECT work_order, material, kit, n_work_orders, confidence, lift, free_qty
FROM (
    SELECT work_order, list(DISTINCT material) AS bought FROM clean_postings
    WHERE work_order IS NOT NULL AND material IS NOT NULL
    GROUP BY work_order
)
JOIN spare_kits ON list_has_all(list_append(bought, material), kit)
    AND NOT list_contains(bought, material)
LEFT JOIN stock_by_material USING (material)
WHERE confidence >= 0.6
QUALIFY row_number() OVER (
    PARTITION BY work_order, material ORDER BY confidence DESC, n_work_orders DESC, kit
) = 1
