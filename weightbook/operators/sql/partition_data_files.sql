-- The listed objects that hold rows.
SELECT *, regexp_extract(file_path, '(?s)^.*/') AS folder,
       TRY_CAST(regexp_extract(file_path, 'anomesdia=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS anomesdia
FROM object_listing
WHERE ends_with(file_path, '.parquet')
