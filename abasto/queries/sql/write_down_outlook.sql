-- uses: idle_stock_report
SELECT *, deduction - lag(deduction) OVER (PARTITION BY currency ORDER BY as_of) AS added_deduction
FROM (
    SELECT as_of, currency,
        count(*) FILTER (as_of - last_movement >= 180 AND computed_type = 'NO CRITICO') AS n_idle,
        coalesce(sum(stock_value::DECIMAL(30,2) * CASE
            WHEN as_of - last_movement > 720 THEN 1
            WHEN as_of - last_movement > 360 THEN 0.6
            WHEN as_of - last_movement >= 180 THEN 0.5
        END) FILTER (declared_type = 'NO CRITICO'), 0) AS deduction
    FROM idle_stock_report, (
        SELECT day::DATE AS as_of
        FROM generate_series(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS t(day)
    )
    GROUP BY ALL
)
