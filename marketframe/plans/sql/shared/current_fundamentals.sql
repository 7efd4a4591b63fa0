SELECT *
FROM fundamentals
QUALIFY row_number() OVER (PARTITION BY symbol, period_end, freq, item ORDER BY fetched_at DESC) = 1
