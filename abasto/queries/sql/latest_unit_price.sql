-- uses: requisition_lines line_order_facts price_in_usd
SELECT description, src_row, po_date, price_usd / nullif(ordered_qty, 0)::DOUBLE AS unit_price_usd
FROM requisition_lines JOIN line_order_facts USING (src_row) JOIN price_in_usd USING (src_row)
WHERE description IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY description
    ORDER BY po_date DESC NULLS LAST, req_no NULLS LAST, req_item NULLS LAST, src_row
) = 1
