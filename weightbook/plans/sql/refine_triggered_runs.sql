WITH files AS (SELECT DISTINCT file_path, indice, anomesdia, modified_at FROM raw_constituents),
runs AS (
    SELECT event_id, f.file_path, first(p.file_path ORDER BY p.modified_at DESC, p.file_path) AS previous_file
    FROM (${announced_objects}) m
    JOIN files f ON f.file_path = m.file_path
    LEFT JOIN files p ON p.indice = f.indice AND p.anomesdia = f.anomesdia - 1 AND p.modified_at <= m.sent_at
    WHERE m.pos = 0
    GROUP BY ALL
), both_days AS (
    SELECT event_id, t.*, t.part_pct - y.part_pct AS diff_part_pct
    FROM runs r
    JOIN raw_constituents t ON t.file_path = r.file_path
    LEFT JOIN raw_constituents y
      ON y.file_path = r.previous_file AND y.codigo = t.codigo AND y.acao = t.acao AND y.tipo = t.tipo
    UNION ALL
    SELECT event_id, y.*, NULL FROM runs r JOIN raw_constituents y ON y.file_path = r.previous_file
)
SELECT event_id, indice, anomesdia, codigo AS ticker, acao, tipo, qtde_teorica AS n_acoes_teoricas,
       part_pct, diff_part_pct,
       CASE WHEN part_pct <= 0.1 THEN 'pequena'
            WHEN part_pct <= 1 THEN 'media'
            WHEN part_pct > 1 THEN 'grande' END AS nivel_participacao
FROM both_days
