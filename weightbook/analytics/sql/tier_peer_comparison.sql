WITH holdings AS (
    SELECT indice, date_trunc('month', anomesdia)::DATE AS month, ticker,
           arg_min(nivel_participacao, anomesdia) AS start_tier,
           arg_max(part_pct, anomesdia) / arg_min(part_pct, anomesdia) AS growth
    FROM (${weight_delta})
    WHERE part_pct > 0
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT *, count(*) OVER peers AS n_peers, median(growth) OVER peers AS peer_median,
       rank() OVER (peers ORDER BY round(growth, 9) DESC) AS peer_rank
FROM holdings
WINDOW peers AS (PARTITION BY indice, month, start_tier)
