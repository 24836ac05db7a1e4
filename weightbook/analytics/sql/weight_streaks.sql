WITH moves AS (
    SELECT *, row_number() OVER (PARTITION BY indice, ticker ORDER BY anomesdia)
              - row_number() OVER (PARTITION BY indice, ticker, sign(diff_part_pct) ORDER BY anomesdia) AS island
    FROM (${weight_delta})
    WHERE diff_part_pct IS DISTINCT FROM 0
)
SELECT indice, ticker, min(anomesdia) AS first_day, max(anomesdia) AS last_day,
       CASE WHEN diff_part_pct > 0 THEN 'up' ELSE 'down' END AS direction,
       count(*)::INT AS n_moves, sum(diff_part_pct) AS total_change
FROM moves
WHERE diff_part_pct IS NOT NULL
GROUP BY indice, ticker, direction, island
HAVING count(*) >= 3
