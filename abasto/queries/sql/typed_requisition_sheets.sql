-- uses: sheet_records
SELECT file_id, sheet_row,
    v['req_no']::BIGINT AS req_no,
    v['req_item']::INTEGER AS req_item,
    v['material'] AS material,
    v['po_no']::BIGINT AS po_no,
    v['req_po_item']::INTEGER AS req_po_item,
    v['requester'] AS requester,
    v['req_deletion_flag'] AS req_deletion_flag,
    v['req_release_indicator'] AS req_release_indicator,
    v['req_date']::DATE AS req_date,
    v['unit'] AS unit,
    v['requested_qty']::DECIMAL(18,3) AS requested_qty,
    v['description'] AS description
FROM sheet_records
WHERE kind = 'requisitions'
