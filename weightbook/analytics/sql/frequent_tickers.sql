SELECT *, (sum(n_rows) OVER (PARTITION BY month))::BIGINT AS month_rows
FROM (SELECT date_trunc('month', anomesdia)::DATE AS month, codigo AS ticker, count(*) AS n_rows
      FROM raw_constituents
      GROUP BY ALL)
QUALIFY n_rows * 200 >= month_rows
