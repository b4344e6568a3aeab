-- One row per data cell: its text, and as value that text if it is valid for the column's type.
-- uses: sheet_columns required_columns
SELECT file_id, kind, accepted, sheet_row, column_name, type, cell_pos, cell,
    CASE type
        WHEN 'string' THEN cell
        WHEN 'int' THEN try_cast(trunc(number) AS INTEGER)::VARCHAR
        WHEN 'bigint' THEN try_cast(trunc(number) AS BIGINT)::VARCHAR
        WHEN 'decimal(18,2)' THEN try_cast(round(number, 2) AS DECIMAL(18,2))::VARCHAR
        WHEN 'decimal(18,3)' THEN try_cast(round(number, 3) AS DECIMAL(18,3))::VARCHAR
        WHEN 'decimal(18,6)' THEN try_cast(round(number, 6) AS DECIMAL(18,6))::VARCHAR
        WHEN 'date' THEN moment::DATE::VARCHAR
        ELSE moment::VARCHAR
    END AS value
FROM (
    SELECT *, nullif(cells[cell_pos], '') AS cell,
        CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(cell) AS DECIMAL(38,18))
        END AS number,
        CASE WHEN regexp_full_match(cell, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})? *')
            THEN try_cast(trim(cell) AS TIMESTAMP)
        END AS moment
    FROM sheet_rows
    JOIN sheet_columns USING (file_id, kind)
    JOIN required_columns USING (file_id, kind)
    WHERE sheet_row >= CASE kind WHEN 'movements' THEN 6 WHEN 'idle_stock' THEN 4 ELSE 2 END
        AND array_to_string(cells[if(kind = 'movements', 2, 1):], '') <> ''
)
