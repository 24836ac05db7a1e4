WITH points AS (
    SELECT indice, codigo AS ticker, date_trunc('month', anomesdia)::DATE AS month, anomesdia, part_pct,
           min(part_pct) OVER (PARTITION BY indice, codigo, month ORDER BY anomesdia DESC) AS later_low
    FROM (${snapshot_scan})
    WHERE part_pct IS NOT NULL
)
SELECT indice, ticker, month, count(*)::INT AS n_days,
       min(part_pct) AS min_part_pct, first(anomesdia ORDER BY part_pct, anomesdia) AS min_day,
       max(part_pct) AS max_part_pct, first(anomesdia ORDER BY part_pct DESC, anomesdia) AS max_day,
       max(part_pct - later_low) AS max_fall
FROM points
GROUP BY ALL
