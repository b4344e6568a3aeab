-- uses: requisition_lines received_orders stock_by_material critical_codes
WITH demand AS (
    SELECT material, req_date - DATE '2021-01-01' AS day, sum(requested_qty)::DOUBLE AS quantity
    FROM requisition_lines
    WHERE material IS NOT NULL AND req_deleted = '' AND requested_qty > 0
        AND req_date BETWEEN DATE '2021-01-01' AND DATE '2023-12-31'
    GROUP BY ALL
), lead_times AS (
    SELECT material, (first_receipt - po_date)::DOUBLE AS days
    FROM received_orders WHERE material IS NOT NULL AND first_receipt >= po_date
), facts AS (
    SELECT *,
        coalesce(
            (SELECT median(days) FROM lead_times l WHERE l.material = d.material),
            (SELECT median(days) FROM lead_times),
            0
        ) AS lead_days,
        material IN (FROM critical_codes) AS is_critical,
        coalesce((SELECT free_qty FROM stock_by_material s WHERE s.material = d.material), 0)
            + coalesce((
                SELECT sum(open_qty) FROM received_orders o
                WHERE o.material = d.material AND open_qty > 0
            ), 0) AS available_qty
    FROM (
        SELECT material, avg(coalesce(quantity, 0)) AS daily_mean,
            stddev_pop(coalesce(quantity, 0)) AS daily_sd
        FROM (SELECT * FROM (SELECT DISTINCT material FROM demand), range(1095) AS days(day))
        LEFT JOIN demand USING (material, day)
        GROUP BY material
    ) d
)
SELECT * EXCLUDE (available_qty),
    daily_mean * lead_days + if(is_critical, 2.33, 1.65) * daily_sd * sqrt(lead_days) AS reorder_point,
    available_qty,
    greatest(reorder_point - available_qty, 0) AS to_buy_qty
FROM facts
