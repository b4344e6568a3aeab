-- uses: first_idle_rows stock_by_material
SELECT material, stock_qty, free_qty, stock_qty - free_qty AS difference,
    CASE
        WHEN s.material IS NULL THEN 'not_in_stock'
        WHEN stock_qty IS NULL THEN 'no_quantity'
        WHEN stock_qty <> free_qty THEN 'differs'
    END AS finding
FROM first_idle_rows LEFT JOIN stock_by_material s USING (material)
WHERE finding IS NOT NULL
