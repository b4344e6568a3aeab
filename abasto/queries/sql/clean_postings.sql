-- Postings with normalized materials, numeric work orders and upper-cased requesters.
-- uses: codes
SELECT t.* REPLACE (
    m.code AS material,
    CASE WHEN regexp_full_match(w.code, '[0-9]+') THEN w.code END AS work_order,
    upper(replace(requester, 'ß', 'SS')) AS requester
)
FROM postings t
LEFT JOIN codes m ON m.raw = t.material
LEFT JOIN codes w ON w.raw = t.work_order
