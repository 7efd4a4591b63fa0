WITH closes AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) AS bar_start,
           CAST(arg_max(price, trade_id) AS DOUBLE) AS close
    FROM {{valid_trades}}
    WHERE price > 0
    GROUP BY ALL
), moves AS (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY bar_start)) AS rtn FROM closes
)
SELECT symbol, CAST(bar_start AS DATE) AS date, count(rtn) AS n_returns,
       sqrt(coalesce(sum(rtn * rtn), 0)) AS rv
FROM moves
GROUP BY ALL
