SELECT symbol, date, log_rtn,
       sqrt(252 * list_reduce(
           list(log_rtn * log_rtn) OVER (PARTITION BY symbol ORDER BY date),
           lambda variance, square: 0.94 * variance + 0.06 * square)) AS volatility
FROM {{usable_returns}}
WHERE log_rtn IS NOT NULL
