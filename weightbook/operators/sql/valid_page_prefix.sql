-- A page is read if it is the n-th good page of its run and has the number n.
SELECT run_id, page, len(items)::INT AS n_items
FROM (${decoded_pages})
WHERE outcome = 'ok' AND page >= 1
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY page) = page
