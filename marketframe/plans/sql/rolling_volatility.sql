SELECT symbol, date, log_rtn,
       CASE WHEN count(log_rtn) OVER recent = 21 THEN sqrt(12 * sum(log_rtn * log_rtn) OVER recent) END AS rv
FROM {{usable_returns}}
WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 20 PRECEDING)
