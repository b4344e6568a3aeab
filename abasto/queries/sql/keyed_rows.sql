-- Every row of the keyed extracts: its key as text, whether that is missing, and its content.
-- uses: clean_requisitions clean_po_lines clean_work_orders clean_movements clean_idle_stock
SELECT table_name, src_row, key_values, is_missing,
    json_merge_patch(content, '{"src_row": null, "material": null}')::VARCHAR AS content
FROM (
    SELECT 'requisitions' AS table_name, src_row,
        [t.req_no::VARCHAR, c.material, t.req_item::VARCHAR] AS key_values,
        false AS is_missing, to_json(t) AS content
    FROM requisitions t JOIN clean_requisitions c USING (src_row)
    UNION ALL
    SELECT 'po_lines', src_row, [t.po_no::VARCHAR, c.material, t.po_item::VARCHAR],
        t.po_no IS NULL, to_json(t)
    FROM po_lines t JOIN clean_po_lines c USING (src_row)
    UNION ALL
    SELECT 'work_orders', src_row, [work_order], work_order IS NULL, to_json(t)
    FROM clean_work_orders t
    UNION ALL
    SELECT 'movements', src_row, [material], material IS NULL, to_json(t) FROM clean_movements t
    UNION ALL
    SELECT 'idle_stock', src_row, [material], material IS NULL, to_json(t) FROM clean_idle_stock t
    UNION ALL
    SELECT 'fx_rates', src_row, [rate_year::VARCHAR, rate_month::VARCHAR],
        rate_year IS NULL OR rate_month IS NULL, to_json(t)
    FROM fx_rates t
)
