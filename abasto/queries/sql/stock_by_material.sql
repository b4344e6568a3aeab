-- uses: clean_stock
SELECT material, coalesce(sum(free_qty), 0) AS free_qty, coalesce(sum(free_value), 0) AS free_value
FROM clean_stock
WHERE material IS NOT NULL
GROUP BY material
