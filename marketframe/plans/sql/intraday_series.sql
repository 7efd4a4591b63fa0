SELECT dataset, symbol, coalesce(e.market, 'USD') AS market, bar_interval, ts, open, high, low, close, volume
FROM {{series_entries}} e
WHERE dataset IN ('stock_intraday', 'crypto_intraday') AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY dataset, symbol, coalesce(e.market, 'USD'), bar_interval, ts
    ORDER BY fetched_at DESC, payload_id DESC) = 1
