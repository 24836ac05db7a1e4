WITH refined AS (${weight_delta}),
large AS (SELECT indice, ticker FROM refined QUALIFY anomesdia = max(anomesdia) OVER (PARTITION BY indice) AND part_pct > 1),
moves AS (SELECT * FROM refined SEMI JOIN large USING (indice, ticker) WHERE diff_part_pct IS NOT NULL)
SELECT a.indice, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*)::INT AS n_days,
       corr(a.diff_part_pct, b.diff_part_pct) AS correlation
FROM moves a JOIN moves b ON a.indice = b.indice AND a.anomesdia = b.anomesdia AND a.ticker < b.ticker
GROUP BY ALL
HAVING count(*) >= 20 AND stddev_samp(a.diff_part_pct) > 0.000001 AND stddev_samp(b.diff_part_pct) > 0.000001
