-- The true distinct counts that approx_active_keys estimates.
-- uses: clean_postings
SELECT period_label, count(*) AS n_postings, count(DISTINCT po_no) AS n_orders,
    count(DISTINCT material) AS n_materials, count(DISTINCT work_order) AS n_work_orders
FROM clean_postings,
    unnest([strftime(posting_date, '%Y-%m'), strftime(posting_date, '%Y'), 'all']) t(period_label)
WHERE posting_date IS NOT NULL
GROUP BY period_label
