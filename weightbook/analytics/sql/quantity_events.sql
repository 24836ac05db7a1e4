WITH counted AS (SELECT * FROM (${snapshot_scan}) WHERE codigo <> '' AND qtde_teorica > 0)
SELECT t.codigo AS ticker, t.anomesdia, count(*) AS n_indices,
       count(*) FILTER (t.qtde_teorica <> y.qtde_teorica) AS n_changed,
       median(t.qtde_teorica / y.qtde_teorica) FILTER (t.qtde_teorica <> y.qtde_teorica) AS quantity_ratio
FROM counted t JOIN counted y ON y.indice = t.indice AND y.codigo = t.codigo AND y.anomesdia = t.anomesdia - 1
GROUP BY ALL
HAVING n_changed > n_indices / 2
