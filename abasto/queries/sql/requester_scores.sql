-- The subsequence length uses one bit per letter of user_id, which may have up to 62.
-- uses: clean_requisitions clean_po_lines clean_postings
WITH pairs AS (
    SELECT requester, user_id,
        list_sort(regexp_extract_all(requester, '[^ \t\n\v\f\r]+')) AS words_x,
        list_sort(regexp_extract_all(user_id, '[^ \t\n\v\f\r]+')) AS words_y,
        list_sort(list_intersect(words_x, words_y)) AS shared,
        greatest(length(requester), length(user_id)) AS longer,
        least(length(requester), length(user_id)) AS shorter,
        if(longer > 8 * shorter, 600, 900) AS part_weight
    FROM requester_master, (
        SELECT requester FROM clean_requisitions
        UNION SELECT requester FROM clean_po_lines
        UNION SELECT requester FROM clean_postings
    )
    WHERE requester IS NOT NULL
), worded AS (
    SELECT *,
        list_sort(list_distinct([w FOR w IN words_x IF NOT list_contains(shared, w)])) AS own_x,
        list_sort(list_distinct([w FOR w IN words_y IF NOT list_contains(shared, w)])) AS own_y
    FROM pairs
), listed AS (
    SELECT requester, user_id, unnest(
        [([requester], [user_id], 1000, false)] || if(2 * longer < 3 * shorter, [
            (words_x, words_y, 950, false),
            (shared || own_x, shared, 950, false),
            (shared, shared || own_y, 950, false),
            (shared || own_x, shared || own_y, 950, false)
        ], [
            ([requester], [user_id], part_weight, true),
            (shared, shared, part_weight * 95 // 100, false),
            (words_x, words_y, part_weight * 95 // 100, true),
            (own_x, own_y, part_weight * 95 // 100, true)
        ])
    ) AS comparison
    FROM worded
), comparisons AS (
    SELECT requester, user_id, comparison[3] AS weight, comparison[4] AS is_partial,
        array_to_string(comparison[1], ' ') AS x, array_to_string(comparison[2], ' ') AS y
    FROM listed
), windows AS (
    SELECT requester, user_id, weight, x, y FROM comparisons WHERE NOT is_partial
    UNION
    SELECT requester, user_id, weight, x,
        unnest([y[greatest(i - length(x), 0) + 1:i] FOR i IN range(1, length(x || y))])
    FROM comparisons WHERE is_partial AND length(x) <= length(y)
    UNION
    SELECT requester, user_id, weight,
        unnest([x[greatest(i - length(y), 0) + 1:i] FOR i IN range(1, length(x || y))]), y
    FROM comparisons WHERE is_partial AND length(y) <= length(x)
), measured AS (
    SELECT *, length(y) - bit_count(list_reduce(
        [(1::BIGINT << length(y)) - 1] || [
            list_sum([(y[j + 1] = x[i + 1])::BIGINT << j FOR j IN range(length(y))])::BIGINT
            FOR i IN range(length(x))
        ],
        lambda state, mask: ((state + (state & mask)) | (state - (state & mask)))
            & ((1::BIGINT << length(y)) - 1)
    )) AS common
    FROM windows
)
SELECT requester, user_id,
    max(if(x = '' OR y = '', 0, 200 * common * weight / (1000 * length(x || y)))) AS score
FROM measured
GROUP BY requester, user_id
