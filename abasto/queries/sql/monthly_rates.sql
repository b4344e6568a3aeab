-- The first row of each month of exchange rates.
SELECT * FROM fx_rates
WHERE rate_year IS NOT NULL AND rate_month BETWEEN 1 AND 12
QUALIFY row_number() OVER (PARTITION BY rate_year, rate_month ORDER BY src_row) = 1
