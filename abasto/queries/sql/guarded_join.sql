-- uses: clean_postings clean_work_orders clean_movements
SELECT p.src_row, work_center, equipment, last_movement,
    if(orders_ok, [], ['work_orders']) || if(movements_ok, [], ['movements']) AS skipped
FROM (
    SELECT *,
        (SELECT count(work_order) = count(DISTINCT work_order) FROM clean_work_orders) AS orders_ok,
        (SELECT count(material) = count(DISTINCT material) FROM clean_movements) AS movements_ok
    FROM clean_postings
) p
LEFT JOIN clean_work_orders w ON w.work_order = if(orders_ok, p.work_order, NULL)
LEFT JOIN clean_movements m ON m.material = if(movements_ok, p.material, NULL)
