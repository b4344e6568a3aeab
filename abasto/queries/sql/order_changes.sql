-- The usable rows of the follow-up order sheets.
-- uses: sheet_records codes
SELECT file_id, sheet_row,
    v['po_no']::BIGINT AS po_no,
    code AS material,
    v['po_item']::INTEGER AS po_item,
    upper(replace(v['requester'], 'ß', 'SS')) AS requester,
    v['supplier'] AS supplier,
    v['release_strategy']::INTEGER AS release_strategy,
    v['release_state'] AS release_state,
    v['po_release_indicator'] AS po_release_indicator,
    v['po_deletion_flag'] AS po_deletion_flag,
    v['po_date']::DATE AS po_date,
    v['ordered_qty']::DECIMAL(18,3) AS ordered_qty,
    v['open_qty']::DECIMAL(18,3) AS open_qty,
    v['open_value']::DECIMAL(18,2) AS open_value,
    v['net_price']::DECIMAL(18,2) AS net_price,
    v['currency'] AS currency
FROM sheet_records LEFT JOIN codes ON raw = v['material']
WHERE kind = 'po_lines' AND v['po_no'] IS NOT NULL
