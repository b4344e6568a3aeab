-- uses: valued_orders
SELECT (3 - grouping(po_year) - grouping(po_month) - grouping(line_type))::INTEGER AS depth,
    po_year, po_month, line_type,
    count(*) AS n_lines,
    count(DISTINCT po_no) AS n_orders,
    count(*) - count(spend_usd) AS n_unvalued,
    coalesce(sum(spend_usd), 0) AS spend_usd,
    coalesce(sum(open_usd), 0) AS open_usd
FROM (
    SELECT *, year(po_date)::INTEGER AS po_year, month(po_date)::INTEGER AS po_month,
        if(material IS NULL, 'SERVICIO', 'COMPRA') AS line_type
    FROM valued_orders
)
GROUP BY ROLLUP (po_year, po_month, line_type)
