WITH RECURSIVE held AS (
    SELECT indice, nth, anomesdia, acao, tipo, qtde_teorica,
           translate(codigo, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
    FROM (${snapshot_scan}) JOIN (${snapshot_calendar}) USING (indice, anomesdia)
    WHERE codigo <> ''
), successors AS (
    SELECT a.code AS ticker, first(b.code ORDER BY b.anomesdia DESC, b.code) AS successor
    FROM held a
    JOIN held b
      ON b.indice = a.indice AND b.nth = a.nth + 1
     AND b.acao = a.acao AND b.tipo = a.tipo AND b.qtde_teorica = a.qtde_teorica
    ANTI JOIN held stays ON stays.indice = b.indice AND stays.nth = b.nth AND stays.code = a.code
    ANTI JOIN held was ON was.indice = a.indice AND was.nth = a.nth AND was.code = b.code
    WHERE a.acao <> '' AND a.qtde_teorica > 0
    GROUP BY ALL
), walk AS (
    SELECT ticker, successor AS reached, [ticker] AS visited FROM successors
    UNION ALL
    SELECT w.ticker, s.successor, list_append(visited, reached)
    FROM walk w JOIN successors s ON s.ticker = w.reached
    WHERE NOT list_contains(visited, reached)
)
SELECT ticker, successor, reached AS final_ticker, len(visited)::INT AS n_steps
FROM successors LEFT JOIN (SELECT * FROM walk WHERE reached NOT IN (SELECT ticker FROM successors)) USING (ticker)
