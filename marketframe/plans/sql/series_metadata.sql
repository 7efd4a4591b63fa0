SELECT payload_id, unnest(json_keys(doc, '$.Meta')) AS field, dataset, unnest(doc ->> '$.Meta.*') AS value
FROM {{json_payloads}}
WHERE dataset IN ('stock_daily', 'crypto_daily', 'stock_intraday', 'crypto_intraday')
