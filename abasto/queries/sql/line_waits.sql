-- Each live line's wait for its order and for that order's approval.
-- uses: requisition_lines line_order_facts line_document_status
SELECT *, coalesce(until <= DATE '2024-01-01', false) AS is_finished,
    (if(is_finished, until, DATE '2024-01-01') - since)::INTEGER AS wait_days
FROM (
    SELECT src_row, req_no, req_item, line_type, unnest(['order', 'approval']) AS stage,
        unnest([req_date, po_date]) AS since, unnest([po_date, approval_date]) AS until
    FROM requisition_lines
    JOIN line_order_facts USING (src_row)
    JOIN line_document_status USING (src_row)
    WHERE req_deleted = '' AND po_deleted = ''
)
WHERE wait_days >= 0
