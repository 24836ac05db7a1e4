WITH weeks AS (
    SELECT indice, codigo AS ticker, date_trunc('week', anomesdia)::DATE AS week_start, count(*)::INT AS n_days,
           arg_min(part_pct, anomesdia) AS open_part_pct, arg_max(part_pct, anomesdia) AS close_part_pct
    FROM (${snapshot_scan})
    WHERE part_pct IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, w.close_part_pct - p.close_part_pct AS week_change
FROM weeks w LEFT JOIN weeks p ON p.indice = w.indice AND p.ticker = w.ticker AND p.week_start = w.week_start - 7
