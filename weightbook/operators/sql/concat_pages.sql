-- The items of the pages that are read.
SELECT * FROM (${explode_results}) SEMI JOIN (${valid_page_prefix}) USING (run_id, page)
