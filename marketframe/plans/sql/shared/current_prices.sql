SELECT symbol, date,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
       volume, fetched_at
FROM prices
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
