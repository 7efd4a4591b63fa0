WITH closes AS (
    SELECT symbol, date, close
    FROM {{current_prices}}
    WHERE close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
), share_counts AS (
    SELECT symbol, CAST(attributes['shares_outstanding'] AS BIGINT) AS shares
    FROM {{current_profiles}}
    WHERE regexp_full_match(attributes['shares_outstanding'], '[0-9]{1,18}')
), quarters AS (
    SELECT symbol, period_end, value
    FROM {{current_fundamentals}} JOIN closes USING (symbol)
    WHERE freq = 'quarterly' AND item = 'net_income' AND value IS NOT NULL AND period_end <= date
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY period_end DESC) <= 4
), earnings AS (
    SELECT symbol, CAST(sum(value) AS DECIMAL(30, 2)) AS trailing_earnings
    FROM quarters
    GROUP BY symbol
    HAVING count(*) = 4 AND max(period_end) - min(period_end) <= 300
)
SELECT symbol, date, close, shares, close * shares AS market_cap, trailing_earnings,
       CASE WHEN shares > 0 AND trailing_earnings > 0 THEN close * shares / trailing_earnings END AS pe_ratio
FROM closes LEFT JOIN share_counts USING (symbol) LEFT JOIN earnings USING (symbol)
