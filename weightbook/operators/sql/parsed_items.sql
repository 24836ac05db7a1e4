-- Every item with its cleaned text and its numbers, which are null where they cannot be read.
WITH spaced AS (
    SELECT *, list_transform(
        [cod, asset, type, theoricalQty, part],
        lambda text: coalesce(trim(regexp_replace(text, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' '), '')
    ) AS texts
    FROM (${explode_results})
), numbers AS (
    SELECT *, translate(texts[4], '. ', '') AS digits, trim(translate(texts[5], ',%', '.'), ' ') AS dotted
    FROM spaced
)
SELECT * EXCLUDE (texts, digits, dotted), texts[1] AS codigo, texts[2] AS acao, texts[3] AS tipo,
       CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN TRY_CAST(digits AS BIGINT) END AS quantity,
       CASE WHEN regexp_full_match(dotted, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(dotted AS DOUBLE)) THEN TRY_CAST(dotted AS DOUBLE) END AS weight,
       CASE WHEN NOT contains(part, '%') THEN weight END AS plain_weight
FROM numbers
