-- uses: line_waits
SELECT *,
    min(wait_days) FILTER (share_waiting < 0.500000001) OVER (PARTITION BY stage, line_type)
        AS median_days
FROM (
    SELECT *,
        product(1 - n_finished / n_at_risk) OVER (PARTITION BY stage, line_type ORDER BY wait_days)
            AS share_waiting
    FROM (
        SELECT stage, line_type, wait_days,
            (sum(count(*)) OVER (PARTITION BY stage, line_type ORDER BY wait_days DESC))::BIGINT
                AS n_at_risk,
            count(*) FILTER (is_finished) AS n_finished,
            count(*) FILTER (NOT is_finished) AS n_unfinished
        FROM line_waits
        GROUP BY stage, line_type, wait_days
    )
)
