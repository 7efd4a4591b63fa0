WITH priced AS (
    SELECT symbol, trade_id, date_trunc('hour', ts) AS hour_start, CAST(price AS DOUBLE) AS price
    FROM {{valid_trades}}
    WHERE price > 0
), steps AS (
    SELECT w.symbol, window_end,
           ln(price / lag(price) OVER so_far) AS log_rtn, price / max(price) OVER so_far - 1 AS drawdown
    FROM (SELECT DISTINCT symbol, hour_start + INTERVAL 1 HOUR AS window_end FROM priced) w
    JOIN priced t ON t.symbol = w.symbol AND hour_start >= window_end - INTERVAL 1 DAY AND hour_start < window_end
    WINDOW so_far AS (PARTITION BY w.symbol, window_end ORDER BY hour_start, trade_id)
)
SELECT symbol, window_end, count(*) AS cnt, sqrt(coalesce(sum(log_rtn * log_rtn), 0)) AS realized_volatility,
       min(drawdown) AS max_drawdown
FROM steps
GROUP BY symbol, window_end
