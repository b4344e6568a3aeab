-- uses: critical_codes stock_by_material order_lines requisition_lines
SELECT material, coalesce(s.free_qty, 0) AS free_qty, coalesce(inbound, 0) AS inbound_qty,
    oldest_po_date, coalesce(unordered, 0) AS n_unordered,
    CASE WHEN inbound > 0 THEN 'ordered' WHEN unordered > 0 THEN 'requested' ELSE 'none' END
        AS supply
FROM (SELECT DISTINCT material FROM critical_codes)
LEFT JOIN stock_by_material s USING (material)
LEFT JOIN (
    SELECT material, sum(open_qty) AS inbound, min(po_date) AS oldest_po_date
    FROM order_lines WHERE po_deleted = '' AND open_qty > 0 GROUP BY ALL
) USING (material)
LEFT JOIN (
    SELECT material, count(*) AS unordered
    FROM requisition_lines WHERE po_no IS NULL AND req_deleted = '' GROUP BY ALL
) USING (material)
WHERE coalesce(s.free_qty, 0) <= 0
