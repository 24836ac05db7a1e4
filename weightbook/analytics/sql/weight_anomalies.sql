SELECT indice, anomesdia, ticker, diff_part_pct, (count(diff_part_pct) OVER baseline)::INT AS n_baseline,
       stddev_samp(diff_part_pct) OVER baseline AS volatility,
       (diff_part_pct - avg(diff_part_pct) OVER baseline) / volatility AS z_score
FROM (${weight_delta})
WINDOW baseline AS (
    PARTITION BY indice, ticker ORDER BY anomesdia RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY n_baseline >= 10 AND volatility > 0.000001 AND round(abs(z_score), 6) > 4
