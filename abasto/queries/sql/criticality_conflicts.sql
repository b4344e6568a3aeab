-- uses: idle_stock_report
SELECT src_row, material, declared_type, computed_type,
    CASE declared_type
        WHEN 'NO CRITICO' THEN 'listed_not_declared'
        WHEN 'CRITICO' THEN 'declared_not_listed'
        ELSE 'unknown_label'
    END AS conflict,
    currency, stock_value, deduction,
    CASE WHEN computed_type = 'NO CRITICO' THEN stock_value::DECIMAL(30,2) * CASE
        WHEN idle_days > 720 THEN 1 WHEN idle_days > 360 THEN 0.6 WHEN idle_days >= 180 THEN 0.5
        ELSE 0
    END END::DECIMAL(20,3) AS deduction_by_list
FROM idle_stock_report
WHERE declared_type IS DISTINCT FROM computed_type
