SELECT min(src_row) AS src_row, * EXCLUDE (src_row), count(*) AS n_copies
FROM postings
GROUP BY ALL
