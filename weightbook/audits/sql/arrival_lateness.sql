WITH folders AS (
    SELECT TRY_CAST(regexp_extract(folder, 'anomesdia=([0-9]{4}-[0-9]{2}-[0-9]{2})/\z', 1) AS DATE) AS anomesdia,
           min(modified_at) AS first_at
    FROM (${partition_data_files})
    GROUP BY folder
), delays AS (
    SELECT anomesdia, floor(date_diff('microsecond', anomesdia + INTERVAL 3 HOUR, first_at) / 1e6)::BIGINT AS delay
    FROM folders WHERE anomesdia IS NOT NULL
)
SELECT anomesdia, count(*) AS n_folders, count(*) FILTER (delay > 3600) AS n_late,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_seconds,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_seconds,
       max(delay) AS max_seconds
FROM delays
GROUP BY anomesdia
