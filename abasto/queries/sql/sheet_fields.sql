-- The columns of each extract, with their types and sheet headers.
SELECT * FROM (VALUES
    ('requisitions', 'req_no', 'bigint', 'Solicitud de pedido'),
    ('requisitions', 'req_item', 'int', 'Pos.solicitud pedido'),
    ('requisitions', 'material', 'string', 'Material'),
    ('requisitions', 'po_no', 'bigint', 'Pedido'),
    ('requisitions', 'req_po_item', 'int', 'Posición de pedido'),
    ('requisitions', 'requester', 'string', 'Solicitante'),
    ('requisitions', 'req_deletion_flag', 'string', 'Indicador de borrado'),
    ('requisitions', 'req_release_indicator', 'string', 'Indicador liberación'),
    ('requisitions', 'req_date', 'date', 'Fecha de solicitud'),
    ('requisitions', 'unit', 'string', 'Unidad de medida'),
    ('requisitions', 'requested_qty', 'decimal(18,3)', 'Cantidad solicitada'),
    ('requisitions', 'description', 'string', 'Texto breve'),
    ('postings', 'po_no', 'bigint', 'Nro Pedido'),
    ('postings', 'material', 'string', 'Material'),
    ('postings', 'po_item', 'int', 'Pos. Pedido'),
    ('postings', 'work_order', 'string', 'Orden de mantenimiento'),
    ('postings', 'requester', 'string', 'Solicitante de la solicitud pedido'),
    ('postings', 'entered_at', 'timestamp_ntz', 'Fecha de registro'),
    ('postings', 'posting_date', 'date', 'Fecha contable'),
    ('postings', 'receipt_date', 'date', 'Fecha de registro.1'),
    ('postings', 'invoice_date', 'date', 'Fecha Doc. Fact.'),
    ('postings', 'approval_date', 'date', 'Fecha de aprobación de la orden de compr'),
    ('postings', 'payment_terms', 'string', 'Condición de pago del pedido'),
    ('postings', 'req_net_value', 'decimal(18,2)', 'Valor net. Solped'),
    ('postings', 'asset_no', 'string', 'Numero de activo'),
    ('po_lines', 'po_no', 'bigint', 'Documento compras'),
    ('po_lines', 'material', 'string', 'Material'),
    ('po_lines', 'po_item', 'int', 'Posición'),
    ('po_lines', 'requester', 'string', 'Solicitante'),
    ('po_lines', 'supplier', 'string', 'Proveedor/Centro suministrador'),
    ('po_lines', 'release_strategy', 'int', 'Estrategia liberac.'),
    ('po_lines', 'release_state', 'string', 'Estado liberación'),
    ('po_lines', 'po_release_indicator', 'string', 'Ind.liberación'),
    ('po_lines', 'po_deletion_flag', 'string', 'Indicador de borrado'),
    ('po_lines', 'po_date', 'date', 'Fecha documento'),
    ('po_lines', 'ordered_qty', 'decimal(18,3)', 'Cantidad de pedido'),
    ('po_lines', 'open_qty', 'decimal(18,3)', 'Por entregar (cantidad)'),
    ('po_lines', 'open_value', 'decimal(18,2)', 'Por entregar (valor)'),
    ('po_lines', 'net_price', 'decimal(18,2)', 'Precio neto'),
    ('po_lines', 'currency', 'string', 'Moneda'),
    ('work_orders', 'work_order', 'string', 'Orden'),
    ('work_orders', 'work_center', 'string', 'Pto.tbjo.responsable'),
    ('work_orders', 'location_name', 'string', 'Denominación de la ubicación técnica'),
    ('work_orders', 'object_name', 'string', 'Denominación de objeto técnico'),
    ('work_orders', 'equipment', 'string', 'Equipo'),
    ('stock', 'material', 'string', 'Material'),
    ('stock', 'free_qty', 'decimal(18,3)', 'Libre utilización'),
    ('stock', 'free_value', 'decimal(18,2)', 'Valor libre util.'),
    ('movements', 'material', 'string', 'Material'),
    ('movements', 'last_issue', 'date', 'Últ.salida'),
    ('movements', 'last_consumption', 'date', 'Últ.cons.'),
    ('movements', 'last_movement', 'date', ' Últ.mov.'),
    ('critical_parts', 'material', 'string', 'Código SAP.'),
    ('idle_stock', 'material', 'string', 'Material'),
    ('idle_stock', 'description', 'string', 'Descripcion'),
    ('idle_stock', 'stock_value', 'decimal(18,2)', 'Valor stock'),
    ('idle_stock', 'currency', 'string', 'Moneda'),
    ('idle_stock', 'stock_qty', 'decimal(18,3)', 'Stock'),
    ('idle_stock', 'area', 'string', 'AREA'),
    ('idle_stock', 'ordered_by', 'string', 'PEDIDO POR'),
    ('idle_stock', 'responsible', 'string', 'RESPONSABLE'),
    ('idle_stock', 'notes', 'string', 'OBSERVACIONES'),
    ('idle_stock', 'unit', 'string', 'Und'),
    ('idle_stock', 'last_receipt', 'date', 'Últ.entr.'),
    ('idle_stock', 'last_movement', 'date', ' Últ.mov.'),
    ('idle_stock', 'declared_type', 'string', 'Tipo de Repuesto'),
    ('fx_rates', 'rate_year', 'int', 'Año'),
    ('fx_rates', 'rate_month', 'int', 'Mes'),
    ('fx_rates', 'pen_per_usd', 'decimal(18,6)', 'Tipo_Cambio_PEN'),
    ('fx_rates', 'eur_per_usd', 'decimal(18,6)', 'Tipo_Cambio_EUR')
) AS t(kind, column_name, type, header)
