WITH refined AS (${weight_delta})
SELECT t.indice, t.anomesdia, t.ticker, y.nivel_participacao AS from_tier, t.nivel_participacao AS to_tier,
       y.part_pct AS previous_part_pct, t.part_pct
FROM refined t
JOIN refined y
  ON y.indice = t.indice AND y.anomesdia = t.anomesdia - 1
 AND y.ticker = t.ticker AND y.acao = t.acao AND y.tipo = t.tipo
WHERE y.nivel_participacao <> t.nivel_participacao
