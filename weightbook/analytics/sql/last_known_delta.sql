WITH snapshots AS (${snapshot_scan})
SELECT t.indice, t.anomesdia, t.codigo AS ticker, t.part_pct, k.anomesdia AS known_day,
       (t.anomesdia - k.anomesdia)::INT AS gap_days, t.part_pct - k.part_pct AS diff_since_known
FROM snapshots t
ASOF LEFT JOIN (SELECT * FROM snapshots WHERE part_pct IS NOT NULL) k
  ON k.indice = t.indice AND k.codigo = t.codigo AND t.anomesdia > k.anomesdia
