-- The runs of the three jobs, from what their own queries say of them.
WITH refined AS (
    SELECT event_id, count(*) AS n_rows, count(DISTINCT anomesdia) AS n_days
    FROM (${refine_triggered_runs})
    GROUP BY ALL
), runs(job, run_id, started_at, outcome, n_rows) AS (
    SELECT 'extract', run_id, started_at,
           CASE WHEN n_rows = 0 THEN 'no_data' WHEN stop_reason = 'empty' THEN 'ok' ELSE 'cut_short' END, n_rows
    FROM (${ingest_counts}) JOIN extract_runs USING (run_id)
    UNION ALL
    SELECT 'trigger', event_id, sent_at, if(status_code = 200, 'ok', 'bad_message'), 0 FROM (${trigger_refine})
    UNION ALL
    SELECT 'refine', event_id, sent_at,
           coalesce(error, CASE n_days WHEN 2 THEN 'ok' WHEN 1 THEN 'no_previous' ELSE 'no_file' END),
           if(error IS NULL, coalesce(n_rows, 0), 0)
    FROM (${resolve_input_paths}) JOIN (${trigger_refine}) USING (event_id) LEFT JOIN refined USING (event_id)
)
SELECT job, run_id, started_at, outcome,
       CASE WHEN outcome = 'ok' THEN 'succeeded'
            WHEN outcome IN ('cut_short', 'no_previous') THEN 'warned' ELSE 'failed' END AS status,
       n_rows
FROM runs
