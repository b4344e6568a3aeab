-- Every spelling of a code in the tables, and its normal form.
SELECT raw, CASE
        WHEN raw IN ('', 'nan') THEN NULL
        WHEN regexp_full_match(raw, '[0-9]+(\.0+)?')
            THEN coalesce(nullif(ltrim(split_part(raw, '.', 1), '0'), ''), '0')
        ELSE raw
    END AS code
FROM (
    SELECT material AS raw FROM requisitions
    UNION SELECT material FROM postings
    UNION SELECT work_order FROM postings
    UNION SELECT material FROM po_lines
    UNION SELECT work_order FROM work_orders
    UNION SELECT material FROM stock
    UNION SELECT material FROM movements
    UNION SELECT material FROM critical_parts
    UNION SELECT material FROM idle_stock
    UNION SELECT unnest(cells) FROM sheet_rows
)
