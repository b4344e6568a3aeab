-- The true counts that material_demand_forecast learns from and predicts.
-- uses: requisition_lines
SELECT material, date_trunc('quarter', req_date)::DATE AS quarter_start, count(*) AS n_lines
FROM requisition_lines
WHERE material IS NOT NULL AND req_date IS NOT NULL AND req_deleted = ''
GROUP BY ALL
