WITH paths AS (
    SELECT event_id, file_path AS path, split_part(file_path, '/', 3) AS bucket,
           regexp_extract(file_path, 'anomesdia=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS date_text
    FROM (${announced_objects})
    WHERE pos = 0 AND input_file IS NOT NULL
)
SELECT event_id, path, bucket, ltrim(substr(path, length(bucket) + 6), '/') AS object_key,
       coalesce(nullif(regexp_extract(object_key, '(?s)^.*/'), ''), '/') AS prefix,
       TRY_CAST(date_text AS DATE) AS anomesdia, anomesdia - 1 AS previous_day,
       replace(path, date_text, previous_day::VARCHAR) AS previous_path,
       CASE WHEN date_text = '' THEN 'no_date' WHEN anomesdia IS NULL THEN 'bad_date' END AS error
FROM paths
