SELECT indice, codigo AS ticker, count(*)::INT AS n_days, regr_slope(part_pct, x) AS slope,
       regr_intercept(part_pct, x) AS fitted_last,
       CASE WHEN min(part_pct) < max(part_pct) THEN regr_r2(part_pct, x) END AS r2
FROM (SELECT *, anomesdia - max(anomesdia) OVER (PARTITION BY indice, codigo) AS x
      FROM (${snapshot_scan})
      WHERE part_pct > 0)
GROUP BY ALL
HAVING count(*) >= 10
