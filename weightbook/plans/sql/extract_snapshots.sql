-- Each run's deduplicated items under the run's index and start day.
SELECT run_id, indice, started_at::DATE AS anomesdia, codigo, acao, tipo, qtde_teorica, part_pct
FROM extract_runs JOIN (${dedup_keep_first}) USING (run_id)
