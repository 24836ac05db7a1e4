-- The rows of each index's current file.
SELECT * FROM raw_constituents
QUALIFY dense_rank() OVER (PARTITION BY indice ORDER BY anomesdia DESC, modified_at DESC, file_path) = 1
