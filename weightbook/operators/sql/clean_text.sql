SELECT field, raw_value, count(*) AS n_items, cleaned
FROM (SELECT unnest(['cod', 'asset', 'type']) AS field, unnest([cod, asset, type]) AS raw_value,
             unnest([codigo, acao, tipo]) AS cleaned
      FROM (${parsed_items}))
GROUP BY ALL
