WITH typed AS (
    SELECT *, list_sort(list_distinct(regexp_extract_all(tipo, '[^ ]+'))) AS words
    FROM (${snapshot_scan})
    WHERE codigo <> '' AND tipo <> ''
)
SELECT t.codigo AS ticker, t.anomesdia, y.tipo AS old_tipo, t.tipo AS new_tipo, count(*) AS n_indices,
       array_to_string(list_filter(t.words, lambda word: NOT list_contains(y.words, word)), ' ') AS added,
       array_to_string(list_filter(y.words, lambda word: NOT list_contains(t.words, word)), ' ') AS dropped
FROM typed t JOIN typed y ON y.indice = t.indice AND y.codigo = t.codigo AND y.anomesdia = t.anomesdia - 1
WHERE y.tipo <> t.tipo
GROUP BY ALL
