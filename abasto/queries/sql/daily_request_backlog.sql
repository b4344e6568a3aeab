-- uses: requisition_lines line_order_facts
WITH calendar AS (
    SELECT day::DATE AS backlog_date, unnest(['COMPRA', 'SERVICIO']) AS line_type
    FROM generate_series(DATE '2021-01-01', DATE '2023-12-31', INTERVAL 1 DAY) AS t(day)
), waiting AS (
    SELECT line_type, req_date, coalesce(po_date, DATE '9999-12-31') AS po_date
    FROM requisition_lines JOIN line_order_facts USING (src_row)
    WHERE req_deleted = ''
)
SELECT backlog_date, c.line_type, count(req_date) AS n_waiting,
    avg(backlog_date - req_date) AS mean_age_days
FROM calendar c
LEFT JOIN waiting w
    ON w.line_type = c.line_type AND req_date <= backlog_date AND po_date > backlog_date
GROUP BY ALL
