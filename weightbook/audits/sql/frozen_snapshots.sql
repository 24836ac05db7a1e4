WITH contents AS (
    SELECT indice, anomesdia, list([codigo, acao, tipo, qtde_teorica::VARCHAR, (part_pct + 0)::VARCHAR] ORDER BY codigo) AS content
    FROM (${snapshot_scan})
    GROUP BY ALL
), numbered AS (
    SELECT *, anomesdia - (row_number() OVER (PARTITION BY indice, content ORDER BY anomesdia))::INT AS island
    FROM contents
)
SELECT indice, min(anomesdia) AS first_day, max(anomesdia) AS last_day, count(*)::INT AS n_days,
       len(content) AS n_constituents
FROM numbered
GROUP BY indice, content, island
HAVING count(*) > 1
