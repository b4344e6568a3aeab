-- uses: clean_idle_stock critical_codes
SELECT *,
    CASE WHEN material IN (FROM critical_codes) THEN 'CRITICO' ELSE 'NO CRITICO' END
        AS computed_type,
    (DATE '2024-01-01' - last_movement)::INTEGER AS idle_days,
    CASE WHEN declared_type = 'NO CRITICO' THEN stock_value::DECIMAL(30,2) * CASE
        WHEN idle_days BETWEEN 180 AND 360 THEN 0.5
        WHEN idle_days BETWEEN 361 AND 720 THEN 0.6
        WHEN idle_days > 720 THEN 1
        ELSE 0
    END END::DECIMAL(20,3) AS deduction,
    (stock_value - deduction)::DECIMAL(20,3) AS balance,
    CASE
        WHEN material IN (FROM critical_codes) THEN ''
        WHEN idle_days >= 180 THEN 'inmovilizado'
        ELSE ''
    END AS idle_status
FROM (SELECT min(src_row) AS src_row, * EXCLUDE (src_row) FROM clean_idle_stock GROUP BY ALL)
