WITH months AS (
    SELECT symbol, date_trunc('month', date) AS month, sum(log_rtn * log_rtn) AS squares
    FROM {{daily_returns}}
    WHERE log_rtn IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT symbol, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM months
    GROUP BY symbol
)
SELECT symbol, last_day(month) AS date, sqrt(coalesce(squares, 0)) * sqrt(12) AS rv
FROM calendar LEFT JOIN months USING (symbol, month)
