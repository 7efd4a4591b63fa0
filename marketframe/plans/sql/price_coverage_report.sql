WITH days AS (
    SELECT *, date - lag(date) OVER (PARTITION BY symbol ORDER BY date) AS gap FROM {{current_prices}}
)
SELECT symbol, raw_rows, count(*) AS observations, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (open + high + low + close + adj_close IS NULL) AS missing_prices,
       count(*) FILTER (least(open, high, low, close, adj_close) <= 0) AS non_positive_prices,
       count(*) FILTER (high < low) AS inverted_ranges,
       CAST(max(gap) AS INTEGER) AS longest_gap_days
FROM days JOIN (SELECT symbol, count(*) AS raw_rows FROM prices GROUP BY symbol) USING (symbol)
GROUP BY symbol, raw_rows
