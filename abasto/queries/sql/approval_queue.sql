-- uses: requisition_lines line_order_facts line_document_status pending_approver commitment_type
SELECT a.pending_approver, po_no, count(*) AS n_lines,
    (DATE '2024-01-01' - min(po_date))::INTEGER AS waiting_days,
    row_number() OVER (
        PARTITION BY a.pending_approver ORDER BY min(po_date) NULLS LAST, po_no
    ) AS queue_pos
FROM requisition_lines
JOIN line_order_facts USING (src_row)
JOIN line_document_status USING (src_row)
JOIN pending_approver a USING (src_row)
JOIN commitment_type USING (src_row)
WHERE commitment IN ('SERV. POR FINALIZAR', 'COMPRA POR LLEGAR')
    AND approval_date IS NULL
    AND a.pending_approver IN ('COMPRADOR', 'JEFE LOGÍSTICA', 'GERENTE ADM', 'GERENTE GENERAL')
GROUP BY a.pending_approver, po_no
