WITH steps AS (
    SELECT symbol, date, close, lag(date) OVER by_date AS date_before, lag(close) OVER by_date AS close_before,
           adj_close / lag(adj_close) OVER by_date AS adjusted_ratio
    FROM {{current_prices}}
    WHERE close > 0 AND adj_close > 0
    WINDOW by_date AS (PARTITION BY symbol ORDER BY date)
), explained AS (
    SELECT s.*, coalesce(sum(value) FILTER (kind = 'dividend'), 0) AS dividend,
           coalesce(product(value) FILTER (kind = 'split'), 1) AS split
    FROM steps s
    LEFT JOIN (FROM {{current_events}} WHERE value > 0) e
        ON e.symbol = s.symbol AND e.date > s.date_before AND e.date <= s.date
    GROUP BY ALL
)
SELECT symbol, date, dividend, split, (close + dividend) * split / close_before AS implied_ratio, adjusted_ratio
FROM explained
WHERE abs(implied_ratio - adjusted_ratio) > 0.001
