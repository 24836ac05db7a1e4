WITH fresh AS (
    SELECT s.* FROM (${extract_snapshots}) s JOIN extract_runs USING (run_id)
    QUALIFY dense_rank() OVER (PARTITION BY s.indice, anomesdia ORDER BY started_at DESC, run_id DESC) = 1
), known AS (
    SELECT * FROM fresh
    UNION ALL BY NAME
    SELECT * FROM (${snapshot_scan}) ANTI JOIN fresh USING (indice, anomesdia)
)
SELECT t.indice, t.anomesdia, t.codigo AS ticker, t.acao, t.tipo, t.qtde_teorica AS n_acoes_teoricas,
       t.part_pct, t.part_pct - y.part_pct AS diff_part_pct,
       CASE WHEN t.part_pct <= 0.1 THEN 'pequena'
            WHEN t.part_pct <= 1 THEN 'media'
            WHEN t.part_pct > 1 THEN 'grande' END AS nivel_participacao,
       t.run_id
FROM fresh t
LEFT JOIN known y
  ON y.indice = t.indice AND y.anomesdia = t.anomesdia - 1
 AND y.codigo = t.codigo AND y.acao = t.acao AND y.tipo = t.tipo
