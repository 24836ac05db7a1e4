-- The refined rows of all files against those of the files that pass the quality gate.
WITH passing AS (SELECT file_path FROM (${snapshot_quality_gate}) WHERE passed),
remaining AS (
    SELECT * FROM raw_constituents SEMI JOIN passing USING (file_path)
    QUALIFY dense_rank() OVER (PARTITION BY indice, anomesdia ORDER BY modified_at DESC, file_path) = 1
), after AS (
    SELECT t.indice, t.anomesdia, t.codigo AS ticker, t.acao, t.tipo, t.qtde_teorica AS n_acoes_teoricas,
           t.part_pct, t.part_pct - y.part_pct AS diff_part_pct
    FROM remaining t
    LEFT JOIN remaining y
      ON y.indice = t.indice AND y.anomesdia = t.anomesdia - 1
     AND y.codigo = t.codigo AND y.acao = t.acao AND y.tipo = t.tipo
), reasons AS (
    SELECT DISTINCT indice, anomesdia, if(file_path IN (FROM passing), 'previous_day', 'own_file') AS reason
    FROM (${snapshot_scan})
)
SELECT indice, anomesdia, ticker,
       CASE WHEN o.acao IS NULL THEN 'insert' WHEN n.acao IS NULL THEN 'delete' ELSE 'update' END AS action, reason,
       o.part_pct AS old_part_pct, n.part_pct AS new_part_pct,
       o.diff_part_pct AS old_diff_part_pct, n.diff_part_pct AS new_diff_part_pct
FROM (${weight_delta}) o FULL JOIN after n USING (indice, anomesdia, ticker) JOIN reasons USING (indice, anomesdia)
WHERE (o.acao, o.tipo, o.n_acoes_teoricas, o.part_pct, o.diff_part_pct)
      IS DISTINCT FROM (n.acao, n.tipo, n.n_acoes_teoricas, n.part_pct, n.diff_part_pct)
