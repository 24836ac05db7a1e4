SELECT event_id, sent_at, CASE WHEN input_file IS NULL THEN 500 ELSE 200 END AS status_code, input_file
FROM (${announced_objects})
WHERE pos = 0
