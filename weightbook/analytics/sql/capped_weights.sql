-- Start from a total of 100, then cap and spread the excess; ten passes can cap all that need it.
WITH RECURSIVE positive AS (
    SELECT indice, anomesdia, codigo AS ticker, part_pct, count(*) OVER (PARTITION BY indice, anomesdia) AS n
    FROM (${snapshot_scan})
    WHERE part_pct > 0
), factors AS (
    SELECT indice, anomesdia, 0 AS pass, 100 / sum(part_pct) AS k FROM positive WHERE n > 10 GROUP BY ALL
    UNION ALL
    SELECT indice, anomesdia, pass + 1,
           (100 - 10 * count(*) FILTER (k * part_pct > 10)) / sum(part_pct) FILTER (k * part_pct <= 10)
    FROM factors JOIN positive USING (indice, anomesdia)
    WHERE pass < 10
    GROUP BY indice, anomesdia, pass
)
SELECT indice, anomesdia, ticker, part_pct, CASE WHEN n <= 10 THEN 100 / n ELSE least(10, k * part_pct) END AS capped_pct
FROM positive LEFT JOIN (SELECT * FROM factors WHERE pass = 10) USING (indice, anomesdia)
