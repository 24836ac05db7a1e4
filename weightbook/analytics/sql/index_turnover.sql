SELECT indice, anomesdia, previous_day, sum(abs(coalesce(new_weight, 0) - coalesce(old_weight, 0))) / 2 AS turnover,
       count(*) FILTER (change = 'entry') AS n_entries, count(*) FILTER (change = 'exit') AS n_exits,
       count(*) FILTER (resized) AS n_resized
FROM (${successive_holdings})
GROUP BY ALL
