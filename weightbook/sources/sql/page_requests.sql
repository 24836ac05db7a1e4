WITH requests AS (
    SELECT indice, page::INT AS page,
           printf('{"language": %s, "pageNumber": %d, "pageSize": %d, "index": %s, "segment": %s}',
                  to_json(coalesce(lang, 'pt-br'))::VARCHAR, page, coalesce(page_size, 120),
                  to_json(indice)::VARCHAR, to_json(coalesce(segment, '1'))::VARCHAR) AS request
    FROM (SELECT *, unnest(range(1, max_pages + 1)) AS page FROM index_feeds)
)
SELECT indice, page, 'https://indices.example/portfolio/' || to_base64(encode(array_to_string(list_transform(
    regexp_extract_all(request, '(?s).'),
    lambda c: CASE WHEN unicode(c) < 127 THEN c
                   WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
                   ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024) END
), ''))) AS url
FROM requests
