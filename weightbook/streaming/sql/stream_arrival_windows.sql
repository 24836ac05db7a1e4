WITH messages AS (
    SELECT event_id, sent_at, bool_or(pos = 0 AND input_file IS NOT NULL) AS valid, count(*) AS records, sum(size) AS bytes
    FROM (${announced_objects})
    GROUP BY ALL
)
SELECT date_trunc('hour', sent_at) AS window_start, count(*) AS n_messages, count(*) FILTER (NOT valid) AS n_failed,
       coalesce(sum(records) FILTER (valid), 0)::BIGINT AS n_records,
       coalesce(sum(bytes) FILTER (valid), 0)::BIGINT AS total_bytes
FROM messages
GROUP BY ALL
