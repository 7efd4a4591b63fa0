WITH quotes AS (
    SELECT upper(symbol) || upper(currency) AS pair, ts, arg_max(price, seq) AS price
    FROM {{distinct_quotes}} JOIN assets USING (asset_id)
    GROUP BY ALL
)
SELECT symbol, trade_id, t.ts, t.price,
       CASE WHEN q.ts >= t.ts - INTERVAL 1 HOUR THEN q.ts END AS quote_ts,
       CASE WHEN quote_ts IS NOT NULL THEN q.price END AS quote_price,
       CAST(t.price AS DOUBLE) / CAST(quote_price AS DOUBLE) AS price_ratio
FROM {{valid_trades}} t ASOF LEFT JOIN quotes q ON t.symbol = q.pair AND t.ts >= q.ts
