-- All pairs of indices with a code in common, filtered by their Jaccard similarity.
WITH members AS (
    SELECT indice, codigo, greatest(coalesce(part_pct, 0), 0) AS weight, count(*) OVER (PARTITION BY indice) AS size
    FROM (${portfolio_rows})
    WHERE codigo <> ''
)
SELECT a.indice AS indice_a, b.indice AS indice_b, count(*) AS n_common,
       count(*) / (max(a.size + b.size) - count(*)) AS jaccard, sum(least(a.weight, b.weight)) AS common_weight
FROM members a JOIN members b ON a.codigo = b.codigo AND a.indice < b.indice
GROUP BY ALL
HAVING jaccard >= 0.5
