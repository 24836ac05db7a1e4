SELECT anomesdia, level,
       CASE WHEN level IN ('class_tier', 'class') THEN split_part(tipo, ' ', 1) END AS share_class,
       CASE WHEN level IN ('class_tier', 'tier') THEN tier END AS nivel_participacao,
       count(*) AS n_holdings, count(DISTINCT ticker) AS n_tickers, avg(part_pct) AS avg_part_pct
FROM (SELECT * RENAME (nivel_participacao AS tier), unnest(['class_tier', 'class', 'tier', 'total']) AS level
      FROM (${weight_delta}))
GROUP BY ALL
