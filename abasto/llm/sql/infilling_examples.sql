WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units, len(units) AS n,
        [('0x' || sha256('1:' || doc_id)[start:start + 7])::BIGINT FOR start IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        coalesce(array_to_string(units[1:a], ''), '') AS prefix,
        coalesce(array_to_string(units[a + 1:b], ''), '') AS middle,
        coalesce(array_to_string(units[b + 1:n], ''), '') AS suffix,
        CASE
            WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
        ELSE whole
    END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
