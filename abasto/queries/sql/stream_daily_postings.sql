-- uses: distinct_postings
SELECT entered_at::DATE AS entry_date, count(*) AS n_postings, count(receipt_date) AS n_receipts,
    count(invoice_date) AS n_invoices, count(posting_date) AS n_posted
FROM distinct_postings
WHERE entered_at IS NOT NULL
GROUP BY ALL
