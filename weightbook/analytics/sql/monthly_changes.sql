-- All the changes whose quantiles are estimated.
SELECT date_trunc('month', anomesdia)::DATE AS month, nivel_participacao, list(diff_part_pct) AS changes
FROM (${weight_delta})
WHERE diff_part_pct IS NOT NULL
GROUP BY ALL
ORDER BY month, nivel_participacao
