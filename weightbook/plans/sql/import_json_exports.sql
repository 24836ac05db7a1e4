-- The objects of every export that is a JSON array of nothing but objects.
WITH arrays AS (
    SELECT *, json_extract(CASE WHEN json_valid(content) THEN content END, '$[*]') AS objects FROM json_exports
), flat AS (
    SELECT export_id, indice, exported_at, unnest(range(len(objects))) AS pos, unnest(objects) AS item
    FROM arrays
    WHERE list_bool_and(list_transform(objects, lambda item: json_type(item) = 'OBJECT'))
), dated AS (
    SELECT *, TRY_CAST(regexp_extract(item ->> 'anomesdia', '\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z') AS DATE) AS own_day
    FROM flat
)
SELECT export_id, pos::INT AS pos, indice, coalesce(own_day, exported_at::DATE) AS anomesdia,
       item ->> 'codigo' AS codigo, item ->> 'acao' AS acao, item ->> 'tipo' AS tipo,
       (item ->> 'qtde_teorica')::BIGINT AS qtde_teorica, (item ->> 'part_pct')::DOUBLE AS part_pct,
       own_day IS NULL AS date_assumed
FROM dated
