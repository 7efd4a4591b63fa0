WITH months AS (
    SELECT symbol, date_trunc('month', date) AS month, arg_max(adj_close, date) AS close
    FROM {{usable_returns}}
    GROUP BY ALL
), moves AS (
    SELECT m.symbol, last_day(m.month) AS date, m.close / earlier.close - 1 AS rtn
    FROM months m
    JOIN months earlier ON earlier.symbol = m.symbol AND earlier.month = m.month - INTERVAL 1 MONTH
)
SELECT coalesce(attributes['sector'], 'unknown') AS sector, date,
       count(*) AS n_symbols, avg(rtn) AS mean_rtn, min(rtn) AS min_rtn, max(rtn) AS max_rtn
FROM moves LEFT JOIN {{current_profiles}} USING (symbol)
GROUP BY ALL
