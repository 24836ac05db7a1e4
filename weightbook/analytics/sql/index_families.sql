WITH RECURSIVE links AS (
    SELECT unnest([indice_a, indice_b]) AS indice, unnest([indice_b, indice_a]) AS other FROM (${index_overlap})
), reach AS (
    SELECT DISTINCT indice, indice AS reached FROM raw_constituents
    UNION
    SELECT r.indice, l.other FROM reach r JOIN links l ON l.indice = r.reached
)
SELECT indice, min(reached) AS family, count(*) AS family_size,
       (SELECT count(*) FROM links l WHERE l.indice = reach.indice) AS n_links
FROM reach
GROUP BY indice
