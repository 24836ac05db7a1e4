-- For each index and day, the first row per code of the latest export that covers it.
SELECT r.*
FROM (${import_json_exports}) r JOIN json_exports e USING (export_id)
WHERE codigo IS NOT NULL
QUALIFY dense_rank() OVER (PARTITION BY r.indice, anomesdia ORDER BY exported_at DESC, export_id DESC) = 1
    AND row_number() OVER (PARTITION BY export_id, anomesdia, codigo ORDER BY pos) = 1
