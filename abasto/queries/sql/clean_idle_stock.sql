-- The idle list with normalized materials.
-- uses: codes
SELECT t.* REPLACE (code AS material) FROM idle_stock t LEFT JOIN codes ON raw = t.material
