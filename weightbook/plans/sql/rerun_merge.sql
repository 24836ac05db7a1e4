WITH oldest AS (
    SELECT * FROM raw_constituents
    QUALIFY dense_rank() OVER (PARTITION BY indice, anomesdia ORDER BY modified_at, file_path DESC) = 1
)
SELECT indice, anomesdia, codigo AS ticker,
       CASE WHEN o.file_path IS NULL THEN 'insert' WHEN n.file_path IS NULL THEN 'delete' ELSE 'update' END AS action,
       o.qtde_teorica AS old_qtde, n.qtde_teorica AS new_qtde, o.part_pct AS old_part_pct, n.part_pct AS new_part_pct
FROM oldest o FULL JOIN (${snapshot_scan}) n USING (indice, anomesdia, codigo)
WHERE o.acao IS DISTINCT FROM n.acao OR o.tipo IS DISTINCT FROM n.tipo
   OR o.qtde_teorica IS DISTINCT FROM n.qtde_teorica OR o.part_pct IS DISTINCT FROM n.part_pct
