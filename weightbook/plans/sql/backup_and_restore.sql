-- A round trip through JSON loses nothing but infinite weights.
SELECT indice, anomesdia, codigo, acao, tipo, qtde_teorica, CASE WHEN isfinite(part_pct) THEN part_pct END AS part_pct,
       modified_at AS exported_at,
       (row_number() OVER (PARTITION BY indice, anomesdia ORDER BY codigo) - 1)::INT AS pos,
       (count(*) OVER (PARTITION BY indice, anomesdia))::INT AS n_objects
FROM (${snapshot_scan})
