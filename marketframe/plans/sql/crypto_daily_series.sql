SELECT symbol, market, date, open, high, low, close, volume, fetched_at
FROM {{series_entries}}
WHERE dataset = 'crypto_daily' AND market IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, market, date ORDER BY fetched_at DESC, payload_id DESC) = 1
