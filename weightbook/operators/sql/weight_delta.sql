-- Each snapshot row beside the same security one calendar day earlier.
WITH snapshots AS (${snapshot_scan})
SELECT t.indice, t.anomesdia, t.codigo AS ticker, t.acao, t.tipo, t.qtde_teorica AS n_acoes_teoricas,
       t.part_pct, t.part_pct - y.part_pct AS diff_part_pct,
       CASE WHEN t.part_pct <= 0.1 THEN 'pequena'
            WHEN t.part_pct <= 1 THEN 'media'
            WHEN t.part_pct > 1 THEN 'grande' END AS nivel_participacao
FROM snapshots t
LEFT JOIN snapshots y
  ON y.indice = t.indice AND y.anomesdia = t.anomesdia - 1
 AND y.codigo = t.codigo AND y.acao = t.acao AND y.tipo = t.tipo
