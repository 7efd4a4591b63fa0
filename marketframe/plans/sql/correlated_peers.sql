WITH returns AS (
    FROM {{usable_returns}} WHERE log_rtn IS NOT NULL
), pairs AS (
    SELECT a.symbol, b.symbol AS peer, count(*) AS n_days, round(corr(a.log_rtn, b.log_rtn), 10) AS correlation
    FROM returns a JOIN returns b ON a.date = b.date AND a.symbol <> b.symbol
    GROUP BY a.symbol, b.symbol
    HAVING n_days >= 60 AND min(a.log_rtn) < max(a.log_rtn) AND min(b.log_rtn) < max(b.log_rtn)
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS INTEGER) AS rank,
       peer, n_days, correlation
FROM pairs
QUALIFY rank <= 5
