-- uses: clean_postings first_work_orders stock_by_material first_idle_rows critical_codes
SELECT *, count(*) FILTER (at_risk) OVER (PARTITION BY equipment) AS n_at_risk
FROM (
    SELECT l.*, count(*) OVER (PARTITION BY l.material) AS n_equipment, free_qty, idle_status,
        if(l.material IN (FROM critical_codes), 'Critico', '') AS critical_flag,
        l.material IN (FROM critical_codes) AND coalesce(free_qty <= 0, true) AS at_risk
    FROM (
        SELECT equipment, material, count(DISTINCT work_order) AS n_work_orders,
            max(receipt_date) AS last_receipt
        FROM clean_postings JOIN first_work_orders USING (work_order)
        WHERE equipment IS NOT NULL AND material IS NOT NULL
        GROUP BY ALL
    ) l
    LEFT JOIN stock_by_material s ON s.material = l.material
    LEFT JOIN first_idle_rows i ON i.material = l.material
)
