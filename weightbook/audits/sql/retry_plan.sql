SELECT c.indice, anomesdia, count(*) AS n_runs,
       last(c.run_id ORDER BY started_at, c.run_id) AS last_run_id,
       last(stop_page ORDER BY started_at, c.run_id) AS resume_page,
       bool_or(succeeded) AS partial_saved
FROM (${ingest_counts}) c
JOIN extract_runs r ON r.run_id = c.run_id
LEFT JOIN (${decoded_pages}) p ON p.run_id = c.run_id AND p.page = c.stop_page
GROUP BY ALL
HAVING count(*) FILTER (
    stop_page > 1 AND outcome = 'empty' AND json_type(document, '$.results') = 'ARRAY' AND n_items_unread = 0
) = 0
