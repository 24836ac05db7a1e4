SELECT run_id, page::INT AS page, indice, status, coalesce(outcome, 'no_response') AS outcome,
       coalesce(len(items), 0)::INT AS n_items
FROM (SELECT run_id, indice, unnest(range(1, max_pages + 1)) AS page FROM extract_runs JOIN index_feeds USING (indice))
LEFT JOIN (${decoded_pages}) USING (run_id, page)
