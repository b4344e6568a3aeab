-- uses: requisition_lines order_lines stock_by_material idle_stock_report latest_posting
-- uses: latest_per_work_order latest_receipt
SELECT 'Result' AS dataset, count(*) AS n_rows FROM requisition_lines
UNION ALL SELECT 'ME5A', count(*) FROM requisition_lines
UNION ALL SELECT 'ZMM621_fechaAprobacion', count(*) FROM postings
UNION ALL SELECT 'IW38', count(*) FROM work_orders
UNION ALL SELECT 'ME2N_OC', count(*) FROM order_lines
UNION ALL SELECT 'ZMB52', count(*) FROM stock_by_material
UNION ALL SELECT 'MCBE', count(*) FROM movements
UNION ALL SELECT 'inmovilizados', count(*) FROM idle_stock_report
UNION ALL SELECT 'criticos', count(*) FROM critical_parts
UNION ALL SELECT 'ZMM621_OCompras', count(*) FROM latest_posting
UNION ALL SELECT 'ZMM621_OMant', count(*) FROM latest_per_work_order
UNION ALL SELECT 'ZMM621_HES_HEM', count(*) FROM latest_receipt
