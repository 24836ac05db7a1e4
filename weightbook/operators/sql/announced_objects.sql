-- Each record of each message; a message without records gives one empty row.
-- To decode a URI it is cut into well-formed UTF-8 escapes, cut-off ones, other escapes and plain text.
WITH messages AS (
    SELECT DISTINCT event_id, sent_at,
           coalesce(json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.Records[*]'), []) AS records
    FROM storage_events
), flat AS (
    SELECT event_id, sent_at, pos::INT AS pos, len(records)::INT AS n_records, records[pos + 1] AS record
    FROM (SELECT *, unnest(range(greatest(len(records), 1))) AS pos FROM messages)
), named AS (
    SELECT * EXCLUDE (record), TRY_CAST(record ->> '$.s3.object.size' AS BIGINT) AS size,
           's3://' || (record ->> '$.s3.bucket.name') || '/' || (record ->> '$.s3.object.key') AS input_file
    FROM flat
)
SELECT *, array_to_string(list_transform(
    regexp_extract_all(input_file, '(?is)'
        || '%(?:C[2-9A-F]|D[0-9A-F])%[89AB][0-9A-F]'
        || '|%(?:E0%[AB]|ED%[89]|E[1-9ABCEF]%[89AB])[0-9A-F](?:%[89AB][0-9A-F])?'
        || '|%(?:F0%[9AB]|F4%8|F[123]%[89AB])[0-9A-F](?:%[89AB][0-9A-F]){0,2}'
        || '|%[0-9A-F]{2}|[^%]+|%'),
    lambda piece: CASE WHEN piece = '%' OR piece[1] <> '%' THEN piece
                       ELSE coalesce(TRY(decode(unhex(replace(piece, '%', '')))), chr(65533)) END
), '') AS file_path
FROM named
