-- The normalized codes on the critical list, repeats included.
-- uses: codes
SELECT code AS material FROM critical_parts t JOIN codes ON raw = t.material WHERE code IS NOT NULL
