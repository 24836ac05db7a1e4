SELECT indice, started_at::DATE AS anomesdia, k.codigo, k.acao, k.tipo, k.qtde_teorica,
       coalesce(i.plain_weight, 0) AS part_pct
FROM extract_runs
JOIN (${dedup_keep_first}) k USING (run_id)
JOIN (${parsed_items}) i USING (run_id, page, pos)
QUALIFY dense_rank() OVER (PARTITION BY indice ORDER BY started_at DESC, run_id DESC) = 1
