SELECT symbol, date, adj_close,
       ln(adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY date)) AS log_rtn
FROM {{current_prices}}
WHERE adj_close > 0
