SELECT indice, anomesdia, codigo, coalesce(acao, '') AS acao, coalesce(tipo, '') AS tipo,
       coalesce(qtde_teorica, 0) AS qtde_teorica, coalesce(part_pct, 0) AS part_pct, export_id
FROM (${exported_snapshots}) ANTI JOIN raw_constituents USING (indice, anomesdia)
