WITH files AS (
    SELECT regexp_extract(file_path, '(?:^|/)indice=([^/]+)/', 1) AS indice, modified_at, size_bytes
    FROM (${partition_data_files})
    WHERE indice <> ''
), flagged AS (
    SELECT *, modified_at > lag(modified_at) OVER (PARTITION BY indice ORDER BY modified_at) + INTERVAL 30 MINUTE AS starts
    FROM files
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY indice ORDER BY modified_at) AS burst FROM flagged
)
SELECT indice, min(modified_at) AS first_at, max(modified_at) AS last_at, count(*) AS n_files,
       sum(size_bytes)::BIGINT AS total_bytes
FROM numbered
GROUP BY indice, burst
HAVING count(*) >= 2
