-- uses: requisition_lines stock_by_material clean_movements first_idle_rows critical_codes
SELECT l.src_row, free_qty, last_issue, last_consumption, m.last_movement, idle_days, idle_status,
    stock_value, stock_qty,
    CASE WHEN l.material IN (FROM critical_codes) THEN 'Critico' ELSE '' END AS critical_flag
FROM requisition_lines l
LEFT JOIN stock_by_material s ON s.material = l.material
LEFT JOIN clean_movements m ON m.material = l.material
LEFT JOIN first_idle_rows i ON i.material = l.material
QUALIFY row_number() OVER (PARTITION BY l.src_row ORDER BY m.src_row) = 1
