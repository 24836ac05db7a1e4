SELECT indice, anomesdia, acao, count(*) AS n_securities, sum(qtde_teorica)::BIGINT AS total_shares,
       sum(part_pct) AS total_weight, first(codigo ORDER BY part_pct DESC NULLS LAST, codigo) AS main_ticker
FROM (${snapshot_scan})
GROUP BY ALL
