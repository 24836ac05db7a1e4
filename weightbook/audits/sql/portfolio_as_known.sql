WITH files AS (SELECT indice, anomesdia, file_path, modified_at, count(*) AS n_rows FROM raw_constituents GROUP BY ALL),
mornings AS (SELECT unnest(generate_series(min(anomesdia), max(anomesdia), INTERVAL 1 DAY))::DATE AS known_on FROM files)
SELECT indice, known_on, anomesdia, file_path, n_rows, (known_on - anomesdia)::INT AS age_days
FROM mornings JOIN files ON modified_at <= known_on + INTERVAL 10 HOUR
QUALIFY row_number() OVER (PARTITION BY indice, known_on ORDER BY anomesdia DESC, modified_at DESC, file_path) = 1
