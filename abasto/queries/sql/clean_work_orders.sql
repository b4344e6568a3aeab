-- Work orders with normalized codes.
-- uses: codes
SELECT t.* REPLACE (code AS work_order) FROM work_orders t LEFT JOIN codes ON raw = t.work_order
