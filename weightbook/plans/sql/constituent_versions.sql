-- Along a version, the snapshot's number and the number of rows with its values rise in step.
WITH numbered AS (
    SELECT *, nth - row_number() OVER (PARTITION BY indice, codigo, acao, tipo, qtde_teorica ORDER BY nth) AS island
    FROM (${snapshot_scan}) JOIN (${snapshot_calendar}) USING (indice, anomesdia)
)
SELECT indice, codigo AS ticker, min(anomesdia) AS valid_from, last(next_day ORDER BY nth) AS valid_to,
       (row_number() OVER (PARTITION BY indice, codigo ORDER BY min(anomesdia)))::INT AS version_no,
       acao, tipo, qtde_teorica
FROM numbered
GROUP BY indice, codigo, acao, tipo, qtde_teorica, island
