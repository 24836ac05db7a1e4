-- The rows of each index-day's newest file.
SELECT * FROM raw_constituents
QUALIFY dense_rank() OVER (PARTITION BY indice, anomesdia ORDER BY modified_at DESC, file_path) = 1
