SELECT run_id, page, pos, codigo, first(page) OVER arrival AS kept_page, first(pos) OVER arrival AS kept_pos,
       theoricalQty IS DISTINCT FROM first(theoricalQty) OVER arrival
           OR part IS DISTINCT FROM first(part) OVER arrival AS conflicting
FROM (${parsed_items}) SEMI JOIN (${valid_page_prefix}) USING (run_id, page)
WINDOW arrival AS (PARTITION BY run_id, codigo ORDER BY page, pos)
QUALIFY row_number() OVER arrival > 1
