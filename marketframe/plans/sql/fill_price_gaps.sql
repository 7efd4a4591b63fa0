WITH calendar AS (
    SELECT symbol, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM prices
    GROUP BY symbol
), numbered AS (
    SELECT symbol, date, adj_close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n
    FROM calendar LEFT JOIN {{current_prices}} USING (symbol, date)
    WHERE isodow(date) <= 5 OR fetched_at IS NOT NULL
), neighbors AS (
    SELECT *,
           arg_max(adj_close, n) OVER so_far AS method_ffill,
           arg_min(adj_close, n) OVER ahead AS method_bfill,
           max(n) FILTER (adj_close IS NOT NULL) OVER so_far AS n_before,
           min(n) FILTER (adj_close IS NOT NULL) OVER ahead AS n_after
    FROM numbered
    WINDOW so_far AS (PARTITION BY symbol ORDER BY n), ahead AS (PARTITION BY symbol ORDER BY n DESC)
)
SELECT symbol, date, adj_close, method_ffill, method_bfill,
       coalesce(
           method_ffill + (method_bfill - method_ffill) * (n - n_before) / nullif(n_after - n_before, 0),
           method_ffill) AS method_interpolate
FROM neighbors
