-- Each requested item's statuses once the follow-up order sheets are merged in.
-- uses: requisition_lines line_document_status stock_by_material order_lines_upsert
SELECT src_row,
    CASE WHEN po_deletion_flag = 'L' THEN 'OC.BORRADA' ELSE '' END AS po_deleted,
    CASE WHEN open_qty <= 0 THEN 'CONCLUIDO' ELSE 'PENDIENTE' END AS delivery_status,
    CASE
        WHEN release_strategy IN (0, 1, 2) THEN CASE
            WHEN coalesce(release_state, '') = '' THEN 'COMPRADOR'
            WHEN release_state = 'X' AND release_strategy = 0 THEN 'JEFE LOGÍSTICA'
            WHEN release_state = 'X' THEN 'GERENTE ADM'
            WHEN release_state = 'XX' AND release_strategy = 2 THEN 'GERENTE GENERAL'
        END
        WHEN delivery_status = 'CONCLUIDO' THEN ''
        ELSE 'SIN OC'
    END AS pending_approver,
    CASE
        WHEN req_deleted <> '' OR po_deleted <> '' THEN ''
        WHEN line_type = 'SERVICIO' AND delivery_status = 'PENDIENTE' THEN 'SERV. POR FINALIZAR'
        WHEN line_type = 'COMPRA' AND open_qty > 0 AND invoice_status <> 'SIN OC'
            THEN 'COMPRA POR LLEGAR'
        WHEN line_type = 'COMPRA' AND open_qty = 0 AND free_qty > 0 THEN 'COMPRA POR RETIRAR'
        ELSE ''
    END AS commitment
FROM requisition_lines l
JOIN line_document_status USING (src_row)
LEFT JOIN stock_by_material s ON s.material = l.material
LEFT JOIN order_lines_upsert o ON o.po_no = l.po_no
    AND o.material IS NOT DISTINCT FROM l.material AND o.po_item IS NOT DISTINCT FROM l.req_po_item
