WITH quotes AS (
    SELECT payload_id, doc ->> 'base' AS base, doc ->> 'quote' AS quote,
           TRY_CAST(doc ->> 'rate' AS DOUBLE) AS rate, TRY_CAST(doc ->> 'ts' AS TIMESTAMP) AS ts
    FROM {{json_payloads}}
    WHERE dataset = 'rate' AND json_type(doc, 'base') = 'VARCHAR' AND json_type(doc, 'quote') = 'VARCHAR'
      AND regexp_full_match(doc ->> 'ts', '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
)
SELECT base, quote, rate, ts
FROM quotes
WHERE base IS NOT NULL AND quote IS NOT NULL AND isfinite(rate) AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY base, quote ORDER BY ts DESC, payload_id DESC) = 1
