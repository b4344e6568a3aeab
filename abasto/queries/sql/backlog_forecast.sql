-- Every open wait's own chance for each of 13 weeks, added up.
-- uses: line_waits waiting_time_curves
SELECT stage, line_type, DATE '2024-01-01' + days AS until_date, count(*) AS n_open,
    sum(chance) AS expected_done, sqrt(sum(chance * (1 - chance))) AS std_dev
FROM (
    SELECT src_row, w.stage, w.line_type, ahead::INTEGER AS days,
        1 - min(later.share_waiting / reached.share_waiting) AS chance
    FROM line_waits w
    JOIN waiting_time_curves reached USING (stage, line_type, wait_days)
    JOIN waiting_time_curves later ON later.stage = w.stage AND later.line_type = w.line_type
        AND later.wait_days BETWEEN w.wait_days AND w.wait_days + 91
    JOIN generate_series(7, 91, 7) weeks(ahead) ON later.wait_days - w.wait_days <= ahead
    WHERE NOT is_finished
    GROUP BY ALL
)
GROUP BY ALL
