SELECT indice, anomesdia, codigo AS ticker, part_pct, (count(part_pct) OVER week)::INT AS n_days,
       avg(part_pct) OVER week AS avg_part_pct
FROM (${snapshot_scan})
WINDOW week AS (PARTITION BY indice, codigo ORDER BY anomesdia RANGE INTERVAL 6 DAY PRECEDING)
