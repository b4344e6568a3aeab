-- uses: line_order_facts
SELECT src_row, release_strategy, release_state, delivery_status,
    CASE
        WHEN release_strategy IN (0, 1, 2) THEN CASE
            WHEN coalesce(release_state, '') = '' THEN 'COMPRADOR'
            WHEN release_state = 'X' AND release_strategy = 0 THEN 'JEFE LOGÍSTICA'
            WHEN release_state = 'X' THEN 'GERENTE ADM'
            WHEN release_state = 'XX' AND release_strategy = 2 THEN 'GERENTE GENERAL'
        END
        WHEN delivery_status = 'CONCLUIDO' THEN ''
        ELSE 'SIN OC'
    END AS pending_approver
FROM line_order_facts
