-- The columns that are searched for dependencies, with each row's values as text.
-- uses: clean_requisitions clean_po_lines clean_work_orders
SELECT 'requisitions' AS extract, src_row,
    ['req_no', 'req_item', 'material', 'requester', 'req_date', 'unit'] AS names,
    [req_no::TEXT, req_item::TEXT, material, requester, req_date::TEXT, unit] AS cells
FROM clean_requisitions
UNION ALL
SELECT 'po_lines', src_row,
    ['po_no', 'po_item', 'material', 'supplier', 'po_date', 'currency', 'release_strategy'],
    [po_no::TEXT, po_item::TEXT, material, supplier, po_date::TEXT, currency, release_strategy::TEXT]
FROM clean_po_lines
UNION ALL
SELECT 'work_orders', src_row,
    ['work_order', 'work_center', 'location_name', 'object_name', 'equipment'],
    [work_order, work_center, location_name, object_name, equipment]
FROM clean_work_orders
