WITH days AS (
    SELECT symbol, date, close, adj_close FROM {{current_prices}} WHERE close > 0
), effects AS (
    SELECT d.symbol, d.date,
           close / (close + coalesce(sum(value) FILTER (kind = 'dividend'), 0))
                 / coalesce(product(value) FILTER (kind = 'split'), 1) AS factor
    FROM (FROM {{current_events}} WHERE value > 0) e
    ASOF JOIN days d ON e.symbol = d.symbol AND e.date <= d.date
    GROUP BY d.symbol, d.date, close
)
SELECT d.symbol, d.date, close, adj_close, close * coalesce(product(factor), 1) AS rebuilt_close
FROM days d LEFT JOIN effects later ON later.symbol = d.symbol AND later.date > d.date
GROUP BY d.symbol, d.date, close, adj_close
