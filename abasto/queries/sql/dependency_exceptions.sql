-- uses: profiled_rows near_dependencies
WITH stated AS (
    SELECT extract, src_row, determinant, dependent,
        [cells[list_position(names, name)] FOR name IN determinant] AS given,
        cells[list_position(names, dependent)] AS found,
        count(*) OVER (PARTITION BY extract, determinant, dependent, given, found) AS n
    FROM profiled_rows JOIN near_dependencies USING (extract)
    WHERE dependent IS NOT NULL AND 100 * n_exceptions <= 2 * n_tested
)
SELECT extract, src_row, determinant, dependent, found,
    first_value(found) OVER (
        PARTITION BY extract, determinant, dependent, given ORDER BY n DESC, found NULLS LAST
    ) AS usual
FROM stated
QUALIFY found IS DISTINCT FROM usual
