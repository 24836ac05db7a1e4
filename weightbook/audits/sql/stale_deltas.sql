WITH files AS (SELECT DISTINCT indice, anomesdia, file_path, modified_at FROM raw_constituents),
seen AS (
    SELECT t.indice, t.anomesdia, first(y.file_path ORDER BY y.modified_at DESC, y.file_path) AS previous_file
    FROM (SELECT indice, anomesdia, max(modified_at) AS modified_at FROM files GROUP BY ALL) t
    JOIN files y ON y.indice = t.indice AND y.anomesdia = t.anomesdia - 1 AND y.modified_at <= t.modified_at
    GROUP BY ALL
)
SELECT r.indice, r.anomesdia, r.ticker, r.part_pct - y.part_pct AS diff_at_arrival, r.diff_part_pct AS diff_now
FROM (${weight_delta}) r
LEFT JOIN seen s ON s.indice = r.indice AND s.anomesdia = r.anomesdia
LEFT JOIN raw_constituents y
  ON y.file_path = s.previous_file AND y.codigo = r.ticker AND y.acao = r.acao AND y.tipo = r.tipo
WHERE diff_at_arrival IS DISTINCT FROM diff_now
