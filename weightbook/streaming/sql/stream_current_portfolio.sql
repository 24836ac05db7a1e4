SELECT indice, ticker, anomesdia, acao, tipo, n_acoes_teoricas, part_pct, nivel_participacao
FROM (${weight_delta})
QUALIFY anomesdia = max(anomesdia) OVER (PARTITION BY indice)
