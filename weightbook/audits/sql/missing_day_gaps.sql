WITH span AS (SELECT min(anomesdia) AS first_day, max(anomesdia) AS last_day FROM raw_constituents),
starts AS (
    SELECT indice, coalesce(min(anomesdia), (SELECT first_day FROM span)) AS first_day
    FROM index_feeds LEFT JOIN raw_constituents USING (indice)
    GROUP BY indice
), expected AS (
    SELECT indice, unnest(generate_series(first_day, (SELECT last_day FROM span), INTERVAL 1 DAY))::DATE AS anomesdia
    FROM starts
), missing AS (
    SELECT *, anomesdia - (row_number() OVER (PARTITION BY indice ORDER BY anomesdia))::INT AS island
    FROM expected ANTI JOIN raw_constituents USING (indice, anomesdia)
)
SELECT indice, min(anomesdia) AS gap_start, max(anomesdia) AS gap_end, count(*)::INT AS n_days,
       (count(*) FILTER (isodow(anomesdia) <= 5))::INT AS n_weekdays,
       max(anomesdia) = (SELECT last_day FROM span) AS ongoing
FROM missing
GROUP BY indice, island
