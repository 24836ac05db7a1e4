WITH items AS (${parsed_items})
SELECT run_id, page, pos, 'theoricalQty' AS field, theoricalQty AS raw_value, false AS percent_only
FROM items WHERE quantity IS NULL AND theoricalQty IS DISTINCT FROM ''
UNION ALL
SELECT run_id, page, pos, 'part', part, weight IS NOT NULL
FROM items WHERE plain_weight IS NULL AND part IS DISTINCT FROM ''
