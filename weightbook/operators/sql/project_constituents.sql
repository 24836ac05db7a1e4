-- The items that are read, typed, with 0 for unreadable numbers.
SELECT run_id, page, pos, codigo, acao, tipo, coalesce(quantity, 0) AS qtde_teorica, coalesce(weight, 0) AS part_pct
FROM (${parsed_items}) SEMI JOIN (${valid_page_prefix}) USING (run_id, page)
