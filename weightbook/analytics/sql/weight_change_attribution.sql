WITH positive AS (SELECT * FROM (${snapshot_scan}) WHERE part_pct > 0 AND qtde_teorica > 0)
SELECT t.indice, t.anomesdia, t.codigo AS ticker, t.part_pct - y.part_pct AS diff_part_pct,
       y.part_pct * (t.qtde_teorica / y.qtde_teorica - 1) AS quantity_effect,
       diff_part_pct - quantity_effect AS price_effect,
       (t.part_pct / t.qtde_teorica) / (y.part_pct / y.qtde_teorica) - 1 AS relative_return
FROM positive t
JOIN positive y
  ON y.indice = t.indice AND y.anomesdia = t.anomesdia - 1
 AND y.codigo = t.codigo AND y.acao = t.acao AND y.tipo = t.tipo
