WITH RECURSIVE points AS (
    SELECT indice, anomesdia, codigo AS ticker, part_pct,
           row_number() OVER (PARTITION BY indice, codigo ORDER BY anomesdia) AS nth
    FROM (${snapshot_scan})
    WHERE part_pct IS NOT NULL
), smoothed AS (
    SELECT *, part_pct AS smoothed_pct FROM points WHERE nth = 1
    UNION ALL
    SELECT p.*, pow(0.75, p.anomesdia - s.anomesdia) * s.smoothed_pct
                + (1 - pow(0.75, p.anomesdia - s.anomesdia)) * p.part_pct
    FROM smoothed s JOIN points p ON p.indice = s.indice AND p.ticker = s.ticker AND p.nth = s.nth + 1
)
SELECT * EXCLUDE (nth) FROM smoothed
