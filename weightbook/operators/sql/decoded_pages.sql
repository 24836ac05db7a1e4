-- Each logged page once, with its outcome and, if it is good, its items.
WITH parsed AS (
    SELECT DISTINCT run_id, page, fetched_at, status, CASE WHEN json_valid(body) THEN body END AS document
    FROM page_responses
), classified AS (
    SELECT *, CASE WHEN status IS NULL THEN 'no_response'
                   WHEN status <> 200 THEN 'http_error'
                   WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
                   WHEN json_array_length(document, '$.results') > 0 THEN 'ok'
                   ELSE 'empty' END AS outcome
    FROM parsed
)
SELECT *, CASE WHEN outcome = 'ok' THEN json_extract(document, '$.results[*]') ELSE [] END AS items
FROM classified
