-- uses: requisition_lines
SELECT unnest([
    'before_rules', 'before_rates', 'after_rates', 'before_unit_prices', 'after_unit_prices'
]) AS stage, count(*) AS n_rows
FROM requisition_lines
