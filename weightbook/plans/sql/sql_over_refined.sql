SELECT anomesdia, nivel_participacao,
       count(*) FILTER (diff_part_pct > 0) AS n_up, count(*) FILTER (diff_part_pct < 0) AS n_down,
       count(*) FILTER (diff_part_pct = 0) AS n_flat, count(*) - count(diff_part_pct) AS n_unknown,
       count(DISTINCT ticker) AS n_tickers
FROM (${weight_delta})
WHERE anomesdia BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
GROUP BY ALL
