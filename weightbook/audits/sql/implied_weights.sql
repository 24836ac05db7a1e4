SELECT indice, anomesdia, codigo AS ticker, round(100 - coalesce(sum(part_pct) OVER snapshot, 0), 6) AS implied_part_pct,
       CASE WHEN implied_part_pct <= 0.1 THEN 'pequena'
            WHEN implied_part_pct <= 1 THEN 'media'
            ELSE 'grande' END AS implied_tier
FROM (SELECT *, coalesce(part_pct, 0) = 0 AS lost FROM (${snapshot_scan}))
WINDOW snapshot AS (PARTITION BY indice, anomesdia)
QUALIFY lost AND count(*) FILTER (lost) OVER snapshot = 1 AND implied_part_pct > count(*) OVER snapshot * 1e-3 / 2
