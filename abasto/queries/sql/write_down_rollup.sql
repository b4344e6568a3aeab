-- uses: idle_stock_report
SELECT (3 - grouping(area) - grouping(age_band))::INTEGER AS depth, currency, area, age_band,
    count(*) AS n_rows,
    count(*) FILTER (idle_status = 'inmovilizado') AS n_idle,
    coalesce(sum(stock_value), 0) AS stock_value,
    coalesce(sum(deduction), 0) AS deduction,
    coalesce(sum(balance), 0) AS balance
FROM (
    SELECT *, CASE
        WHEN idle_days < 180 THEN '<180'
        WHEN idle_days <= 360 THEN '180-360'
        WHEN idle_days <= 720 THEN '361-720'
        WHEN idle_days > 720 THEN '>720'
        ELSE 'unknown'
    END AS age_band
    FROM idle_stock_report
)
GROUP BY currency, ROLLUP (area, age_band)
