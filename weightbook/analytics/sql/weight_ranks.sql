WITH ranked AS (
    SELECT indice, anomesdia, codigo AS ticker, part_pct, row_number() OVER by_weight AS rank,
           sum(part_pct) OVER by_weight AS cum_part_pct
    FROM (${snapshot_scan})
    WHERE part_pct > 0
    WINDOW by_weight AS (PARTITION BY indice, anomesdia ORDER BY part_pct DESC, codigo)
)
SELECT t.*, y.rank - t.rank AS rank_change
FROM ranked t LEFT JOIN ranked y ON y.indice = t.indice AND y.ticker = t.ticker AND y.anomesdia = t.anomesdia - 1
