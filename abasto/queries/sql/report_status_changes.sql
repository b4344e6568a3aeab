-- uses: line_order_facts pending_approver commitment_type statuses_after_changes
SELECT * FROM (
    SELECT src_row,
        unnest(['po_deleted', 'delivery_status', 'pending_approver', 'commitment']) AS status_name,
        unnest([o.po_deleted, o.delivery_status, a.pending_approver, c.commitment]) AS old_value,
        unnest([n.po_deleted, n.delivery_status, n.pending_approver, n.commitment]) AS new_value
    FROM line_order_facts o
    JOIN pending_approver a USING (src_row)
    JOIN commitment_type c USING (src_row)
    JOIN statuses_after_changes n USING (src_row)
)
WHERE old_value IS DISTINCT FROM new_value
