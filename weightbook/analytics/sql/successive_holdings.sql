-- The securities of each snapshot and of the index's snapshot before it, side by side.
WITH dated AS (SELECT * FROM (${snapshot_scan}) JOIN (${snapshot_calendar}) USING (indice, anomesdia))
SELECT coalesce(t.indice, y.indice) AS indice, coalesce(t.anomesdia, y.next_day) AS anomesdia,
       coalesce(t.codigo, y.codigo) AS ticker, coalesce(t.previous_day, y.anomesdia) AS previous_day,
       CASE WHEN y.codigo IS NULL THEN 'entry' WHEN t.codigo IS NULL THEN 'exit' END AS change,
       coalesce(t.acao, y.acao) AS acao, t.part_pct AS new_weight, y.part_pct AS old_weight,
       t.qtde_teorica <> y.qtde_teorica AS resized
FROM (SELECT * FROM dated WHERE previous_day IS NOT NULL) t
FULL JOIN (SELECT * FROM dated WHERE next_day IS NOT NULL) y
  ON y.indice = t.indice AND y.codigo = t.codigo AND y.nth = t.nth - 1
