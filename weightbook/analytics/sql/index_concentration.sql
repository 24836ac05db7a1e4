WITH shares AS (
    SELECT indice, anomesdia, part_pct / sum(part_pct) OVER (PARTITION BY indice, anomesdia) AS share
    FROM (${snapshot_scan})
    WHERE part_pct > 0
), differences AS (
    SELECT indice, anomesdia, sum(abs(a.share - b.share)) / 2 AS total
    FROM shares a JOIN shares b USING (indice, anomesdia)
    GROUP BY ALL
)
SELECT indice, anomesdia, count(*) AS n_constituents, sum(share * share) AS hhi, max(share) AS largest_share,
       list_sum(max(share, 10)) AS top_ten_share, max(total) / count(*) AS gini
FROM shares JOIN differences USING (indice, anomesdia)
GROUP BY ALL
