-- The log-rank sums, day by day.
-- uses: line_waits requisition_lines line_order_facts
WITH waits AS (
    SELECT stage, w.line_type, wait_days, is_finished,
        if(stage = 'order', 'material', 'supplier') AS kind,
        if(stage = 'order', material, supplier) AS name,
        if(stage = 'approval' AND release_strategy IN (0, 1, 2), release_strategy, -1) AS chain
    FROM line_waits w
    JOIN requisition_lines USING (src_row)
    JOIN line_order_facts USING (src_row)
), days AS (
    SELECT stage, line_type, chain, wait_days AS day, count(*) FILTER (is_finished) AS ends,
        sum(count(*)) OVER (PARTITION BY stage, line_type, chain ORDER BY wait_days DESC) AS at_risk
    FROM waits
    GROUP BY stage, line_type, chain, wait_days
), shares AS (
    SELECT stage, kind, name, ends, at_risk, count(*) / at_risk AS share,
        count(*) FILTER (wait_days = day) AS own_waits,
        count(*) FILTER (wait_days = day AND is_finished) AS own_ends
    FROM waits
    JOIN days USING (stage, line_type, chain)
    WHERE wait_days >= day
    GROUP BY stage, kind, name, line_type, chain, day, ends, at_risk
)
SELECT stage, kind, name, sum(own_waits)::BIGINT AS n_waits, sum(own_ends)::BIGINT AS n_finished,
    sum(ends * share) AS n_expected,
    (n_finished - n_expected) / nullif(
        sqrt(sum(ends * share * (1 - share) * (at_risk - ends) / greatest(at_risk - 1, 1))), 0
    ) AS z_score
FROM shares
GROUP BY stage, kind, name
