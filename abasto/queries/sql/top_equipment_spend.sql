-- uses: work_order_costs
SELECT work_center, equipment,
    row_number() OVER (PARTITION BY work_center ORDER BY spend_usd DESC, equipment)::INTEGER
        AS spend_rank,
    n_work_orders, spend_usd,
    sum(spend_usd) OVER (PARTITION BY work_center) AS center_usd
FROM (
    SELECT work_center, equipment, count(*) AS n_work_orders,
        sum(goods_usd + services_usd) AS spend_usd
    FROM work_order_costs
    WHERE equipment IS NOT NULL
    GROUP BY ALL
)
QUALIFY spend_rank <= 10
