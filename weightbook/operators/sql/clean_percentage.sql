SELECT 'part' AS field, part AS raw_value, count(*) AS n_items,
       coalesce(weight, 0) AS cleaned, coalesce(plain_weight, 0) AS cleaned_plain
FROM (${parsed_items})
GROUP BY ALL
