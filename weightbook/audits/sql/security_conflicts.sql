WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY codigo, anomesdia, acao, tipo) AS n_agreeing,
           count(*) OVER (PARTITION BY codigo, anomesdia) AS n_indices
    FROM (${snapshot_scan})
    WHERE codigo <> ''
), majorities AS (
    SELECT DISTINCT codigo, anomesdia, acao, tipo, n_agreeing FROM counted WHERE 2 * n_agreeing > n_indices
)
SELECT indice, anomesdia, codigo AS ticker, c.acao, c.tipo, m.acao AS usual_acao, m.tipo AS usual_tipo,
       m.n_agreeing, n_indices
FROM counted c JOIN majorities m USING (codigo, anomesdia)
WHERE c.n_agreeing < m.n_agreeing
