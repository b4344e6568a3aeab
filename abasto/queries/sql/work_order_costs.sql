-- uses: charged_orders first_work_orders
SELECT work_order, work_center, equipment, count(*) AS n_lines,
    coalesce(sum(spend_usd) FILTER (material IS NOT NULL), 0) AS goods_usd,
    coalesce(sum(spend_usd) FILTER (material IS NULL), 0) AS services_usd,
    coalesce(sum(open_usd), 0) AS open_usd
FROM charged_orders LEFT JOIN first_work_orders USING (work_order)
GROUP BY ALL
