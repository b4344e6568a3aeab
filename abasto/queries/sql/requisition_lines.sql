-- uses: clean_requisitions
SELECT *,
    CASE WHEN material IS NULL THEN 'SERVICIO' ELSE 'COMPRA' END AS line_type,
    CASE WHEN lower(req_deletion_flag) = 'true' THEN 'SOLPED BORRADA' ELSE '' END AS req_deleted,
    count(*) OVER (PARTITION BY req_no, material, req_item) AS n_rows
FROM clean_requisitions
QUALIFY row_number() OVER (PARTITION BY req_no, material, req_item ORDER BY src_row) = 1
