WITH steps AS (
    SELECT symbol, ln(price / lag(price) OVER so_far) AS log_rtn, price / max(price) OVER so_far - 1 AS drawdown
    FROM (SELECT symbol, trade_id, CAST(price AS DOUBLE) AS price FROM {{valid_trades}} WHERE price > 0)
    WINDOW so_far AS (PARTITION BY symbol ORDER BY trade_id)
)
SELECT symbol, count(*) AS cnt, sqrt(coalesce(sum(log_rtn * log_rtn), 0)) AS realized_volatility,
       min(drawdown) AS max_drawdown
FROM steps
GROUP BY symbol
