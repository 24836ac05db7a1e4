WITH files AS (
    SELECT *, replace(folder, anomesdia::VARCHAR, (anomesdia - 1)::VARCHAR) AS previous_prefix
    FROM (${partition_data_files})
)
SELECT f.file_path, f.anomesdia, f.previous_prefix,
       first(c.file_path ORDER BY c.modified_at DESC, c.file_path) AS previous_file_now,
       first(c.file_path ORDER BY c.modified_at DESC, c.file_path)
           FILTER (c.modified_at <= f.modified_at) AS previous_file_at_arrival
FROM files f
LEFT JOIN files c ON starts_with(c.file_path, f.previous_prefix)
WHERE f.anomesdia IS NOT NULL
GROUP BY ALL
