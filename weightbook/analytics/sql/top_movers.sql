SELECT indice, anomesdia, CASE WHEN move > 0 THEN 'up' ELSE 'down' END AS direction,
       (row_number() OVER (PARTITION BY indice, anomesdia, move > 0 ORDER BY abs(move) DESC, ticker))::INT AS rank,
       ticker, part_pct, move AS diff_part_pct
FROM (SELECT *, round(diff_part_pct, 6) AS move FROM (${weight_delta}))
WHERE move <> 0
QUALIFY rank <= 5
