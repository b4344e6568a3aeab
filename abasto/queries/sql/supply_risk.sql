-- Twenty passes leave an error below 1e-13.
-- uses: received_orders equipment_spares
WITH RECURSIVE due AS (
    SELECT supplier, material, coalesce(first_receipt - po_date > 60, true) AS is_late
    FROM received_orders
    WHERE supplier IS NOT NULL AND material IS NOT NULL AND po_date + 60 <= DATE '2024-01-01'
), records AS (
    SELECT supplier, avg(is_late::INTEGER) AS own_risk, count(DISTINCT material) AS n_sources
    FROM due GROUP BY supplier
), passes AS (
    SELECT 0 AS pass, supplier, own_risk AS risk FROM records
    UNION ALL
    SELECT pass + 1, supplier, 0.8 * own_risk + 0.2 * avg(risk)
    FROM (SELECT pass, material, avg(risk) AS risk FROM passes JOIN due USING (supplier) GROUP BY ALL)
    JOIN due USING (material) JOIN records USING (supplier)
    WHERE pass < 20
    GROUP BY pass, supplier, own_risk
), materials AS (
    SELECT material, avg(risk) AS risk, count(DISTINCT supplier) AS n_sources
    FROM passes JOIN due USING (supplier) WHERE pass = 20 GROUP BY material
)
SELECT 'supplier' AS kind, supplier AS name, risk, own_risk, n_sources
FROM passes JOIN records USING (supplier) WHERE pass = 20
UNION ALL SELECT 'material', material, risk, NULL, n_sources FROM materials
UNION ALL
SELECT 'equipment', equipment, sum(risk * n_work_orders) / sum(n_work_orders), NULL, count(*)
FROM equipment_spares JOIN materials USING (material) GROUP BY equipment
