-- The true counts that dominant_posting_keys picks from.
-- uses: clean_postings
SELECT column_name, key_value, count(*) AS n_rows
FROM (
    UNPIVOT (SELECT po_no::VARCHAR AS po_no, material, work_order FROM clean_postings)
    ON COLUMNS(*) INTO NAME column_name VALUE key_value
)
GROUP BY ALL
