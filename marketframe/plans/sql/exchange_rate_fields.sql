WITH newest AS (
    SELECT doc ->> 'base' AS base, doc ->> 'quote' AS quote, doc
    FROM {{json_payloads}}
    WHERE dataset = 'rate' AND json_type(doc, '$.base') = 'VARCHAR' AND json_type(doc, '$.quote') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY base, quote ORDER BY fetched_at DESC, payload_id DESC) = 1
), members AS (
    SELECT base, quote, unnest(json_keys(doc)) AS field, unnest(doc ->> '$.*') AS value,
           unnest(json_type(doc, '$.*')) AS kind
    FROM newest
)
SELECT base, quote, field, value FROM members WHERE kind IN ('VARCHAR', 'NULL')
