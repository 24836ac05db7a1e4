WITH snapshots AS (${snapshot_scan}),
sizes AS (SELECT indice, anomesdia, count(*) AS n_stored FROM snapshots GROUP BY ALL),
compared AS (
    SELECT e.indice, e.anomesdia, export_id, n_stored, s.codigo IS NOT NULL AS found,
           e.acao IS NOT DISTINCT FROM s.acao AND e.tipo IS NOT DISTINCT FROM s.tipo
               AND e.qtde_teorica IS NOT DISTINCT FROM s.qtde_teorica
               AND e.part_pct IS NOT DISTINCT FROM s.part_pct AS same
    FROM (${exported_snapshots}) e
    JOIN sizes z ON z.indice = e.indice AND z.anomesdia = e.anomesdia
    LEFT JOIN snapshots s ON s.indice = e.indice AND s.anomesdia = e.anomesdia AND s.codigo = e.codigo
)
SELECT indice, anomesdia, export_id, count(*) FILTER (NOT found) AS n_only_export,
       max(n_stored) - count(*) FILTER (found) AS n_only_raw,
       count(*) FILTER (found AND same) AS n_equal, count(*) FILTER (found AND NOT same) AS n_different
FROM compared
GROUP BY ALL
