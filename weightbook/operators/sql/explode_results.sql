-- The items of all good pages, as text.
SELECT run_id, page, pos::INT AS pos, item ->> 'cod' AS cod, item ->> 'asset' AS asset, item ->> 'type' AS type,
       item ->> 'theoricalQty' AS theoricalQty, item ->> 'part' AS part
FROM (SELECT run_id, page, unnest(range(len(items))) AS pos, unnest(items) AS item FROM (${decoded_pages}))
