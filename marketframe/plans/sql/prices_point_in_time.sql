WITH known AS (
    SELECT symbol, date, CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close, fetched_at
    FROM prices
    WHERE date <= DATE '2024-01-15' AND fetched_at < TIMESTAMP '2024-01-16'
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
)
SELECT known.*, latest.adj_close AS current_adj_close,
       known.adj_close IS DISTINCT FROM latest.adj_close AS revised
FROM known JOIN {{current_prices}} latest USING (symbol, date)
