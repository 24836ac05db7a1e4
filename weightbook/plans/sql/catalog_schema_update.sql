SELECT anomesdia, count(*) AS n_rows, count(DISTINCT indice) AS n_indices,
       count(part_pct) FILTER (anomesdia >= DATE '2024-02-01') AS n_with_tier,
       count(*) FILTER (anomesdia >= DATE '2024-02-01' AND part_pct > 1) AS n_grande
FROM (${snapshot_scan})
GROUP BY ALL
