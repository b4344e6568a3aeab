-- uses: requisition_lines line_document_status
SELECT date_trunc('month', req_date)::DATE AS req_month, line_type,
    count(*) AS n_lines,
    count(*) FILTER (req_deleted <> '') AS n_deleted,
    count(po_no) FILTER (req_deleted = '') AS n_ordered,
    count(approval_date) FILTER (req_deleted = '') AS n_approved,
    count(*) FILTER (req_deleted = '' AND receipt_status = 'ACEPTADO') AS n_received,
    count(*) FILTER (req_deleted = '' AND invoice_status = 'FACTURADO') AS n_invoiced,
    count(*) FILTER (req_deleted = '' AND accounting_status = 'CONTABILIZADO') AS n_posted
FROM requisition_lines JOIN line_document_status USING (src_row)
GROUP BY ALL
