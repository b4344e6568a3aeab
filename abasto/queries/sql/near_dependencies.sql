-- Tries every set of up to three columns against every column, and against the row as place 0.
-- uses: profiled_rows
WITH value_counts AS (
    SELECT extract, bits, names[place] AS dependent,
        [name FOR name, n IN names IF bits & (1 << (n - 1)) > 0] AS determinant,
        [cell FOR cell, n IN cells IF bits & (1 << (n - 1)) > 0] AS given,
        if(place = 0, src_row::TEXT, cells[place]) AS value, count(*) AS n_rows
    FROM profiled_rows, range(128) a(bits), range(8) b(place)
    WHERE bits < 1 << len(names) AND bit_count(bits) <= 3
        AND place <= len(names) AND (bits << 1) & (1 << place) = 0
    GROUP BY ALL
), holding AS (
    SELECT extract, bits, determinant, dependent,
        sum(n_all)::BIGINT AS n_rows, sum(n_all - 1)::BIGINT AS n_tested,
        sum(n_all - n_usual)::BIGINT AS n_exceptions
    FROM (
        SELECT * EXCLUDE (value, n_rows), sum(n_rows) AS n_all, max(n_rows) AS n_usual
        FROM value_counts GROUP BY ALL
    )
    GROUP BY ALL HAVING 100 * n_exceptions <= 2 * n_rows
)
SELECT * EXCLUDE (bits) FROM holding h
WHERE NOT EXISTS (
    FROM holding simpler
    WHERE simpler.extract = h.extract AND simpler.bits & h.bits = simpler.bits
        AND if(simpler.dependent IS NOT DISTINCT FROM h.dependent,
            simpler.bits < h.bits, simpler.dependent IS NULL)
)
