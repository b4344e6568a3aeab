SELECT posting_month, lag_days, count(*) AS n_postings, max(share) AS share_so_far
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY posting_month ORDER BY lag_days) AS share
    FROM (
        SELECT date_trunc('month', posting_date)::DATE AS posting_month,
            floor((epoch(entered_at) - epoch(posting_date)) / 86400)::INTEGER AS lag_days
        FROM postings
        WHERE posting_date IS NOT NULL AND entered_at IS NOT NULL
    )
)
GROUP BY ALL
