WITH snapshots AS (${snapshot_scan})
SELECT t.indice, date_trunc('month', t.anomesdia)::DATE AS month,
       CASE WHEN c.nth = 1 THEN 'first_day'
            WHEN c.previous_day < t.anomesdia - 1 THEN 'missing_day'
            WHEN y.codigo IS NULL THEN 'new_ticker'
            WHEN y.acao <> t.acao THEN 'name_changed'
            WHEN y.tipo <> t.tipo THEN 'type_changed'
            WHEN y.part_pct IS NULL OR t.part_pct IS NULL THEN 'null_weight'
            ELSE 'has_delta' END AS reason,
       count(*) AS n_rows, count(DISTINCT t.codigo) AS n_tickers
FROM snapshots t
JOIN (${snapshot_calendar}) c ON c.indice = t.indice AND c.anomesdia = t.anomesdia
LEFT JOIN snapshots y ON y.indice = t.indice AND y.anomesdia = t.anomesdia - 1 AND y.codigo = t.codigo
GROUP BY ALL
