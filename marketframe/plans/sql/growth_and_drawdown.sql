WITH peaks AS (
    SELECT *, first_value(adj_close) OVER so_far AS opening, max(adj_close) OVER so_far AS peak
    FROM {{usable_returns}}
    WINDOW so_far AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, adj_close / opening AS growth,
       min(date) OVER (PARTITION BY symbol, peak) AS peak_date, adj_close / peak - 1 AS drawdown
FROM peaks
