SELECT codigo AS ticker, anomesdia, count(*) AS n_indices, count(*) FILTER (part_pct <= 0.1) AS n_pequena,
       count(*) FILTER (part_pct > 0.1 AND part_pct <= 1) AS n_media, count(*) FILTER (part_pct > 1) AS n_grande,
       max(part_pct) AS max_part_pct,
       first(indice ORDER BY part_pct DESC, indice) FILTER (part_pct IS NOT NULL) AS top_indice
FROM (${snapshot_scan})
GROUP BY ALL
