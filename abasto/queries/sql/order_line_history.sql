-- uses: order_lines order_changes
WITH states AS (
    SELECT po_no, material, po_item, file_id, {
        'release_state': nullif(release_state, ''),
        'po_deletion_flag': nullif(po_deletion_flag, ''),
        'open_qty': open_qty,
        'net_price': net_price
    } AS state
    FROM (FROM order_lines UNION ALL BY NAME FROM order_changes)
    QUALIFY row_number() OVER (
        PARTITION BY po_no, material, po_item, file_id ORDER BY sheet_row DESC
    ) = 1
), versions AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY po_no, material, po_item ORDER BY file_id NULLS FIRST
    )
)
SELECT po_no, material, po_item, (row_number() OVER line)::INTEGER AS version_no, state.*,
    file_id AS from_file_id, lead(file_id) OVER line AS to_file_id
FROM versions
WINDOW line AS (PARTITION BY po_no, material, po_item ORDER BY file_id NULLS FIRST)
