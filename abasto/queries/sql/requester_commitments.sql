-- uses: procurement_report
SELECT requester_corrected, commitment, count(*) AS n_lines,
    count(DISTINCT requester) AS n_spellings,
    count(*) - count(price_usd) AS n_unpriced,
    coalesce(sum(price_usd), 0) AS price_usd,
    min(req_date) AS oldest_req_date,
    avg(po_creation_days) AS mean_creation_days
FROM procurement_report
WHERE commitment <> ''
GROUP BY requester_corrected, commitment
