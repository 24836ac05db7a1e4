-- The cosine of every pair of indices that share a code with positive weights.
WITH units AS (
    SELECT indice, codigo, part_pct / sqrt(sum(part_pct * part_pct) OVER (PARTITION BY indice)) AS unit
    FROM (${portfolio_rows})
    WHERE codigo <> '' AND part_pct > 0
)
SELECT a.indice, b.indice AS neighbour, sum(a.unit * b.unit) AS similarity,
       row_number() OVER (PARTITION BY a.indice ORDER BY similarity DESC) AS rank
FROM units a JOIN units b ON a.codigo = b.codigo AND a.indice <> b.indice
GROUP BY a.indice, b.indice
