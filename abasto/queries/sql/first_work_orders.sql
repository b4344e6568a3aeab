-- The first row of each work order.
-- uses: clean_work_orders
SELECT * FROM clean_work_orders
QUALIFY row_number() OVER (PARTITION BY work_order ORDER BY src_row) = 1
