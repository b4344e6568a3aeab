-- uses: order_lines
SELECT po_no, n_lines, po_date, po_date + 14 AS due_date, approval_date,
    if(approval_date IS NULL, 'waiting', 'approved_late') AS status,
    (coalesce(approval_date, DATE '2024-01-01') - due_date)::INTEGER AS days_overdue
FROM (
    SELECT po_no, count(*) AS n_lines, min(po_date) AS po_date FROM order_lines
    WHERE po_deleted = '' AND po_date IS NOT NULL AND release_strategy IN (0, 1, 2)
    GROUP BY po_no
)
LEFT JOIN (
    SELECT po_no, min(approval_date) AS approval_date FROM postings
    WHERE approval_date <= DATE '2024-01-01'
    GROUP BY po_no
) USING (po_no)
WHERE due_date < DATE '2024-01-01' AND (approval_date IS NULL OR approval_date > due_date)
