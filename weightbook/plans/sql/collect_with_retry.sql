-- One step per request: a good page leads to the next page, and a failed one to the next attempt.
WITH RECURSIVE attempts AS (
    SELECT run_id, indice, started_at::DATE AS anomesdia,
           row_number() OVER (PARTITION BY indice, started_at::DATE ORDER BY started_at, run_id) AS attempt
    FROM extract_runs
), answers AS MATERIALIZED (
    SELECT indice, anomesdia, attempt, page, outcome = 'ok' AS is_good,
           outcome = 'empty' AND json_type(document, '$.results') = 'ARRAY' AND page > 1 AS is_end
    FROM attempts JOIN (${decoded_pages}) USING (run_id)
), steps(indice, anomesdia, attempt, page) AS (
    SELECT indice, anomesdia, attempt, 1 FROM attempts WHERE attempt = 1
    UNION ALL
    SELECT indice, anomesdia, attempt + if(is_good, 0, 1), page + if(is_good, 1, 0)
    FROM steps JOIN attempts USING (indice, anomesdia, attempt)
    LEFT JOIN answers USING (indice, anomesdia, attempt, page)
    WHERE is_end IS NOT TRUE
), asked AS (
    SELECT *, max(attempt) OVER day AS n_attempts, bool_or(is_end IS TRUE) OVER day AS complete
    FROM steps JOIN attempts USING (indice, anomesdia, attempt)
    LEFT JOIN answers USING (indice, anomesdia, attempt, page)
    WINDOW day AS (PARTITION BY indice, anomesdia)
)
SELECT indice, anomesdia, codigo, acao, tipo, coalesce(quantity, 0) AS qtde_teorica, coalesce(weight, 0) AS part_pct,
       run_id, page, n_attempts::INT AS n_attempts, complete
FROM asked JOIN (${parsed_items}) USING (run_id, page)
QUALIFY row_number() OVER (PARTITION BY indice, anomesdia, codigo ORDER BY page, pos) = 1
