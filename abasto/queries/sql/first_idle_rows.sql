-- The first row of each material in the idle-stock report.
-- uses: idle_stock_report
SELECT * FROM idle_stock_report
WHERE material IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY material ORDER BY src_row) = 1
