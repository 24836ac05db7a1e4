WITH tiered AS (SELECT * FROM (${weight_delta}) WHERE part_pct IS NOT NULL),
moves AS (
    SELECT date_trunc('month', t.anomesdia)::DATE AS month, y.nivel_participacao AS from_tier,
           t.nivel_participacao AS to_tier, count(*) AS n_moves
    FROM tiered t
    JOIN tiered y
      ON y.indice = t.indice AND y.anomesdia = t.anomesdia - 1
     AND y.ticker = t.ticker AND y.acao = t.acao AND y.tipo = t.tipo
    GROUP BY ALL
)
SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY month, from_tier) AS probability FROM moves
