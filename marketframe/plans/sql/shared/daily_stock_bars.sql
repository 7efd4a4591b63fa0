SELECT symbol, date, open, high, low, close, volume, fetched_at, payload_id
FROM {{series_entries}}
WHERE dataset = 'stock_daily' AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, payload_id DESC) = 1
