-- The features that holdings are segmented by.
WITH positive AS (SELECT * FROM (${snapshot_scan}) WHERE part_pct > 0)
SELECT t.indice, t.codigo AS ticker, avg(ln(t.part_pct)) AS log_size, avg(ln(t.part_pct / y.part_pct)) AS drift,
       avg(abs(ln(t.part_pct / y.part_pct))) AS swing
FROM positive t
JOIN positive y
  ON y.indice = t.indice AND y.anomesdia = t.anomesdia - 1
 AND y.codigo = t.codigo AND y.acao = t.acao AND y.tipo = t.tipo
GROUP BY ALL
HAVING count(*) >= 20
