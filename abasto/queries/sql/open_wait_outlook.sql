-- uses: line_waits waiting_time_curves
SELECT src_row, req_no, req_item, w.stage, w.line_type, since, w.wait_days,
    reached.n_at_risk AS n_as_long,
    1 - min(later.share_waiting / reached.share_waiting) AS chance_in_time
FROM line_waits w
JOIN waiting_time_curves reached USING (stage, line_type, wait_days)
JOIN waiting_time_curves later ON later.stage = w.stage AND later.line_type = w.line_type
    AND later.wait_days BETWEEN w.wait_days AND w.wait_days + 30
WHERE NOT is_finished
GROUP BY ALL
