SELECT DISTINCT file_path AS input_file,
       TRY_CAST(regexp_extract(file_path, 'anomesdia=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS anomesdia
FROM (${announced_objects})
WHERE ends_with(file_path, '.parquet') AND anomesdia IS NOT NULL
