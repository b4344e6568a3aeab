-- uses: sheet_records codes
WITH idle_rows AS (
    SELECT file_id, sheet_row,
        code AS material,
        v['description'] AS description,
        v['stock_value']::DECIMAL(18,2) AS stock_value,
        v['currency'] AS currency,
        v['stock_qty']::DECIMAL(18,3) AS stock_qty,
        v['area'] AS area,
        v['ordered_by'] AS ordered_by,
        v['responsible'] AS responsible,
        v['notes'] AS notes,
        v['unit'] AS unit,
        v['last_receipt']::DATE AS last_receipt,
        v['last_movement']::DATE AS last_movement,
        v['declared_type'] AS declared_type
    FROM sheet_records LEFT JOIN codes ON raw = v['material']
    WHERE kind = 'idle_stock'
), critical_codes AS (
    SELECT code FROM sheet_records JOIN codes ON raw = v['material'] WHERE kind = 'critical_parts'
)
SELECT place[1] AS file_id, place[2] AS sheet_row, * EXCLUDE (place),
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
FROM (
    SELECT min([file_id, sheet_row]) AS place, * EXCLUDE (file_id, sheet_row)
    FROM idle_rows GROUP BY ALL
)
