SELECT indice, anomesdia, nivel_participacao, count(*) AS n_constituents, count(DISTINCT acao) AS n_companies,
       sum(n_acoes_teoricas)::BIGINT AS total_shares, sum(part_pct) AS total_weight
FROM (${weight_delta})
GROUP BY ALL
