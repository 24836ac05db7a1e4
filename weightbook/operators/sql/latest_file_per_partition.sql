SELECT regexp_extract(file_path, '(?s)^.*/') AS folder, count(*) AS n_objects,
       count(*) FILTER (is_data) AS n_data_files,
       coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS data_bytes,
       first(file_path ORDER BY modified_at DESC, file_path) FILTER (is_data) AS latest_file,
       max(modified_at) FILTER (is_data) AS latest_modified_at
FROM (SELECT *, ends_with(file_path, '.parquet') AS is_data FROM object_listing)
GROUP BY ALL
