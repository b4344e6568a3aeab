-- uses: requisition_lines line_order_facts line_document_status stock_by_material
SELECT src_row, line_type, delivery_status,
    CASE
        WHEN req_deleted <> '' OR po_deleted <> '' THEN ''
        WHEN line_type = 'SERVICIO' AND delivery_status = 'PENDIENTE' THEN 'SERV. POR FINALIZAR'
        WHEN line_type = 'COMPRA' AND open_qty > 0 AND invoice_status <> 'SIN OC'
            THEN 'COMPRA POR LLEGAR'
        WHEN line_type = 'COMPRA' AND open_qty = 0 AND free_qty > 0 THEN 'COMPRA POR RETIRAR'
        ELSE ''
    END AS commitment
FROM requisition_lines
JOIN line_order_facts USING (src_row)
JOIN line_document_status USING (src_row)
LEFT JOIN stock_by_material USING (material)
