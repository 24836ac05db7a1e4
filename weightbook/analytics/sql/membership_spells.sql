WITH numbered AS (
    SELECT *, nth - row_number() OVER (PARTITION BY indice, codigo ORDER BY nth) AS island
    FROM (${snapshot_scan}) JOIN (${snapshot_calendar}) USING (indice, anomesdia)
)
SELECT indice, codigo AS ticker, min(anomesdia) AS first_day, max(anomesdia) AS last_day, count(*)::INT AS n_snapshots,
       first(part_pct ORDER BY nth) AS entry_part_pct, last(part_pct ORDER BY nth) AS last_part_pct,
       min(nth) = 1 AS since_start, count(next_day) < count(*) AS still_member
FROM numbered
GROUP BY indice, codigo, island
