WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY fetch_day) AS day_items
    FROM (SELECT run_id, fetched_at::DATE AS fetch_day, unnest(items) AS item FROM (${decoded_pages}))
    WHERE json_type(item) = 'OBJECT'
), typed AS (
    SELECT *, lower(json_type(item, '/' || replace(replace(field, '~', '~0'), '/', '~1'))) AS kind
    FROM (SELECT *, unnest(json_keys(item)) AS field FROM objects)
)
SELECT fetch_day, field,
       CASE WHEN kind = 'varchar' THEN 'string'
            WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
            ELSE kind END AS json_type,
       count(*) AS n_items, count(DISTINCT run_id) AS n_runs, count(*) / max(day_items) AS share,
       field IN ('cod', 'asset', 'type', 'theoricalQty', 'part') AS expected
FROM typed
GROUP BY ALL
