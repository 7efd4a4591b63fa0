WITH carried AS (
    SELECT symbol, date, adj_close,
           last_value(adj_close IGNORE NULLS) OVER by_date AS carried,
           adj_close / nullif(lag(adj_close) OVER by_date, 0) AS ratio
    FROM {{current_prices}}
    WINDOW by_date AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, adj_close,
       carried / nullif(lag(carried) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS simple_rtn,
       ln(CASE WHEN ratio > 0 THEN ratio END) AS log_rtn
FROM carried
