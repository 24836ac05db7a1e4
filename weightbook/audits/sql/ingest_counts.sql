-- Each run stops one page after those that it reads.
WITH logged AS (${decoded_pages}),
stops AS (
    SELECT run_id, indice, started_at::DATE AS anomesdia, (count(DISTINCT page) + 1)::INT AS stop_page,
           count(page) AS n_items, count(DISTINCT codigo) AS n_rows
    FROM extract_runs LEFT JOIN (${project_constituents}) USING (run_id)
    GROUP BY ALL
)
SELECT s.run_id, indice, anomesdia, stop_page,
       coalesce(max(outcome) FILTER (page = stop_page), 'no_response') AS stop_reason, n_items, n_rows,
       coalesce(sum(len(items)) FILTER (page > stop_page), 0)::BIGINT AS n_items_unread, n_items > 0 AS succeeded
FROM stops s LEFT JOIN logged USING (run_id)
GROUP BY ALL
