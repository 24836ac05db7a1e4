WITH RECURSIVE names AS (
    SELECT DISTINCT codigo, nullif(acao, '') AS name FROM raw_constituents WHERE codigo <> ''
), reach AS (
    SELECT DISTINCT codigo AS ticker, codigo FROM names
    UNION
    SELECT r.ticker, b.codigo FROM reach r JOIN names a USING (codigo) JOIN names b USING (name)
)
SELECT ticker, min(codigo) AS issuer_key, count(DISTINCT codigo) AS n_tickers, count(DISTINCT name) AS n_names
FROM reach JOIN names USING (codigo)
GROUP BY ticker
