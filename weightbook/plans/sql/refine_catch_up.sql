WITH pending AS (
    SELECT DISTINCT indice, anomesdia FROM raw_constituents WHERE modified_at >= TIMESTAMP '2024-03-01 03:05:00'
)
SELECT r.*, CASE WHEN own.indice IS NOT NULL THEN 'new_file' ELSE 'previous_day' END AS reason
FROM (${weight_delta}) r
LEFT JOIN pending own ON own.indice = r.indice AND own.anomesdia = r.anomesdia
LEFT JOIN pending eve ON eve.indice = r.indice AND eve.anomesdia = r.anomesdia - 1
WHERE own.indice IS NOT NULL OR eve.indice IS NOT NULL
