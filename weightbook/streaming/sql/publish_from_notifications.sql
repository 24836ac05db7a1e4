-- The newest requested file of each index-day, beside the snapshot of the day before.
WITH standing AS (
    SELECT * FROM raw_constituents
    WHERE file_path IN (SELECT path FROM (${resolve_input_paths}) WHERE error IS NULL)
    QUALIFY dense_rank() OVER (PARTITION BY indice, anomesdia ORDER BY modified_at DESC, file_path) = 1
)
SELECT t.indice, t.anomesdia, t.codigo AS ticker, t.acao, t.tipo, t.qtde_teorica AS n_acoes_teoricas,
       t.part_pct, t.part_pct - y.part_pct AS diff_part_pct,
       CASE WHEN t.part_pct <= 0.1 THEN 'pequena'
            WHEN t.part_pct <= 1 THEN 'media'
            WHEN t.part_pct > 1 THEN 'grande' END AS nivel_participacao, t.file_path
FROM standing t
LEFT JOIN (${snapshot_scan}) y
  ON y.indice = t.indice AND y.anomesdia = t.anomesdia - 1
 AND y.codigo = t.codigo AND y.acao = t.acao AND y.tipo = t.tipo
