-- uses: requisition_lines line_order_facts line_document_status pending_approver commitment_type
SELECT src_row,
    CASE WHEN commitment IN ('SERV. POR FINALIZAR', 'COMPRA POR LLEGAR')
        THEN coalesce(po_date, DATE '2024-01-01') - req_date
    END::INTEGER AS po_creation_days,
    CASE WHEN commitment IN ('SERV. POR FINALIZAR', 'COMPRA POR LLEGAR') THEN
        CASE a.pending_approver
            WHEN 'JEFE LOGÍSTICA' THEN approval_date - po_date
            WHEN 'SIN OC' THEN coalesce(approval_date, DATE '2024-01-01') - po_date
        END
    END::INTEGER AS approval_days
FROM requisition_lines
JOIN line_order_facts USING (src_row)
JOIN line_document_status USING (src_row)
JOIN pending_approver a USING (src_row)
JOIN commitment_type USING (src_row)
