-- uses: requisition_lines corrections
SELECT *, lag(req_no) OVER in_time AS previous_req_no,
    (req_date - lag(req_date) OVER in_time)::INTEGER AS gap_days
FROM (
    SELECT coalesce(user_id, requester) AS requester_corrected, material, req_no,
        min(req_date) AS req_date
    FROM requisition_lines LEFT JOIN corrections USING (requester)
    WHERE req_deleted = '' AND req_no IS NOT NULL AND req_date IS NOT NULL
        AND material IS NOT NULL AND requester IS NOT NULL
    GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY requester_corrected, material ORDER BY req_date, req_no)
QUALIFY gap_days <= 7
