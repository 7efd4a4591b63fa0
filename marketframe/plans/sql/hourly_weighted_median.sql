WITH held AS (
    SELECT symbol, date_trunc('hour', ts) AS hour_start, price,
           sum(qty) OVER (PARTITION BY symbol, hour_start ORDER BY price) AS at_or_below,
           sum(qty) OVER (PARTITION BY symbol, hour_start) AS total
    FROM {{valid_trades}}
)
SELECT symbol, hour_start, count(*) AS cnt,
       min(price) FILTER (total > 0 AND at_or_below + at_or_below >= total) AS weighted_median
FROM held
GROUP BY symbol, hour_start
