SELECT file_id, kind, cell_pos, raw_header,
    CASE
        WHEN repeat > 0 THEN raw_header || '.' || repeat
        WHEN kind IN ('critical_parts', 'idle_stock', 'fx_rates') THEN raw_header
        WHEN raw_header = 'SOLICITANTE' THEN 'Solicitante'
        WHEN raw_header = 'Indicador de Liberación' THEN 'Indicador liberación'
        WHEN raw_header = 'ESTRATÉGIA DE LIBERACIÓN' THEN 'Estrategia liberac.'
        WHEN raw_header = 'Numero de orden' THEN 'Orden de mantenimiento'
        ELSE raw_header
    END AS header
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY file_id, kind, raw_header ORDER BY cell_pos) - 1 AS repeat
    FROM (
        SELECT file_id, kind, generate_subscripts(cells, 1)::INTEGER AS cell_pos,
            unnest(cells) AS raw_header
        FROM sheet_rows
        WHERE sheet_row = if(kind IN ('movements', 'idle_stock'), 3, 1)
    )
    WHERE raw_header <> '' AND NOT (kind = 'movements' AND cell_pos = 1)
)
