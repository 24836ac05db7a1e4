WITH delivered AS (${snapshot_calendar}),
every_day AS (
    SELECT indice, unnest(generate_series(min(anomesdia), max(anomesdia), INTERVAL 1 DAY))::DATE AS anomesdia
    FROM delivered GROUP BY indice
)
SELECT e.indice, e.anomesdia, s.codigo AS ticker, s.qtde_teorica, s.part_pct, d.anomesdia AS source_day,
       d.anomesdia < e.anomesdia AS filled
FROM every_day e
ASOF JOIN delivered d ON d.indice = e.indice AND e.anomesdia >= d.anomesdia
JOIN (${snapshot_scan}) s ON s.indice = d.indice AND s.anomesdia = d.anomesdia
