SELECT file_path, count(*) FILTER (pos = 0) AS n_triggers, count(*) FILTER (pos > 0) AS n_skipped,
       min(sent_at) AS first_sent_at,
       CASE WHEN count(modified_at) = 0 THEN 'not_listed'
            WHEN count(sent_at) = 0 THEN 'unannounced'
            WHEN n_triggers = 0 THEN 'skipped'
            WHEN n_triggers > 1 THEN 'repeated'
            ELSE 'ok' END AS state
FROM (${announced_objects}) FULL JOIN object_listing USING (file_path)
WHERE ends_with(file_path, '.parquet')
GROUP BY file_path
