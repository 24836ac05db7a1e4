SELECT indice, anomesdia, ticker, previous_day, change, acao, coalesce(new_weight, old_weight) AS part_pct
FROM (${successive_holdings})
WHERE change IS NOT NULL
