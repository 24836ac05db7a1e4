SELECT 'theoricalQty' AS field, theoricalQty AS raw_value, count(*) AS n_items, coalesce(quantity, 0) AS cleaned
FROM (${parsed_items})
GROUP BY ALL
