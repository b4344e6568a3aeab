-- Movements with normalized materials.
-- uses: codes
SELECT t.* REPLACE (code AS material) FROM movements t LEFT JOIN codes ON raw = t.material
