WITH moves AS (
    SELECT symbol, date, usd_eur,
           adj_close / lag(adj_close) OVER by_date - 1 AS usd_rtn,
           usd_eur / lag(usd_eur) OVER by_date - 1 AS fx_rtn
    FROM {{prices_with_rate}}
    WHERE adj_close > 0 AND usd_eur IS NOT NULL
    WINDOW by_date AS (PARTITION BY symbol ORDER BY date)
)
SELECT *, (1 + usd_rtn) * (1 + fx_rtn) - 1 AS eur_rtn FROM moves
