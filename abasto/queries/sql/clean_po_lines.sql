-- Purchase order rows with normalized materials and upper-cased requesters.
-- uses: codes
SELECT t.* REPLACE (code AS material, upper(replace(requester, 'ß', 'SS')) AS requester)
FROM po_lines t LEFT JOIN codes ON raw = t.material
