-- uses: composite_keys work_order_bridge line_stock_facts line_delays pickup_cost corrections
SELECT po_key, req_key, l.line_type, requester,
    coalesce(user_id, requester) AS requester_corrected, work_center, receipt_status, invoice_date,
    invoice_status, posting_date, accounting_status, receipt_date, material, asset_no,
    requested_qty, unit, req_no, req_item, ordered_qty, open_qty, po_no, po_item,
    req_release_indicator, work_order, payment_terms, req_net_value, location_name, object_name,
    equipment, o.delivery_status, open_value, net_price, description, currency, free_qty,
    req_deleted, po_year, po_month, po_deleted, req_date, po_date, a.pending_approver,
    approval_date, po_creation_days, approval_days, supplier, o.release_state, o.release_strategy,
    fx_rate, price_usd, commitment, last_movement, last_consumption, last_issue, p.pickup_cost,
    idle_days, idle_status, stock_value, stock_qty, critical_flag
FROM requisition_lines l
JOIN (FROM composite_keys WHERE table_name = 'requisitions') USING (src_row)
JOIN line_order_facts o USING (src_row)
JOIN line_document_status USING (src_row)
JOIN work_order_bridge USING (src_row)
JOIN line_stock_facts USING (src_row)
JOIN pending_approver a USING (src_row)
JOIN commitment_type USING (src_row)
JOIN line_delays USING (src_row)
JOIN price_in_usd USING (src_row)
JOIN pickup_cost p USING (src_row)
LEFT JOIN corrections USING (requester)
