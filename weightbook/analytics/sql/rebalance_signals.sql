WITH RECURSIVE points AS (
    SELECT indice, codigo AS ticker, anomesdia, part_pct,
           row_number() OVER (PARTITION BY indice, codigo ORDER BY anomesdia) AS nth
    FROM (${snapshot_scan})
    WHERE part_pct > 0
), walk AS (
    SELECT indice, ticker, nth, part_pct AS target, anomesdia AS set_on FROM points WHERE nth = 1
    UNION ALL
    SELECT p.indice, p.ticker, p.nth,
           CASE WHEN round(abs(p.part_pct - target), 6) >= 0.25 THEN p.part_pct ELSE target END,
           CASE WHEN round(abs(p.part_pct - target), 6) >= 0.25 THEN p.anomesdia ELSE set_on END
    FROM walk w JOIN points p ON p.indice = w.indice AND p.ticker = w.ticker AND p.nth = w.nth + 1
)
SELECT b.indice, b.ticker, b.set_on AS anomesdia, a.target AS old_target, b.target AS new_target,
       CASE WHEN b.target > a.target THEN 'buy' ELSE 'sell' END AS side, (b.set_on - a.set_on)::INT AS days_held
FROM walk a JOIN walk b ON b.indice = a.indice AND b.ticker = a.ticker AND b.nth = a.nth + 1
WHERE b.set_on <> a.set_on
