-- The counts that the sketches estimate.
SELECT level, coalesce(period, min(anomesdia)) AS period_start, count(*) AS n_rows,
       count(DISTINCT codigo) AS n_tickers, count(DISTINCT (indice, codigo)) AS n_holdings
FROM (SELECT *, unnest(['day', 'month', 'all']) AS level,
             unnest([anomesdia, date_trunc('month', anomesdia)::DATE, NULL]) AS period
      FROM raw_constituents)
GROUP BY level, period
ORDER BY level, period_start
