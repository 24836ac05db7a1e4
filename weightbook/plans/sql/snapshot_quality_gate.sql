SELECT file_path, indice, anomesdia, count(*) AS n_rows,
       count(*) FILTER (codigo = '' OR acao = '' OR tipo = '') AS n_blank_text,
       count(*) FILTER (qtde_teorica <= 0) AS n_bad_quantity,
       count(*) FILTER (part_pct IS NULL OR part_pct < 0 OR part_pct > 100) AS n_bad_weight,
       round(coalesce(sum(part_pct), 0), 6) AS total_weight,
       n_blank_text + n_bad_quantity + n_bad_weight = 0 AND total_weight BETWEEN 99.5 AND 100.5 AS passed
FROM raw_constituents
GROUP BY file_path, indice, anomesdia
