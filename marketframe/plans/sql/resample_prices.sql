WITH calendar AS (
    SELECT symbol, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM prices
    GROUP BY symbol
), periods AS (
    SELECT *, unnest(['week', 'month', 'quarter']) AS freq,
           unnest([CAST(date_trunc('week', date) AS DATE) + 6,
                   last_day(date),
                   last_day(date_trunc('quarter', date) + INTERVAL 2 MONTH)]) AS period_end
    FROM calendar
)
SELECT symbol, freq, period_end,
       arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, date) AS close, arg_max(adj_close, date) AS adj_close,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume, count(fetched_at) AS n_days
FROM periods LEFT JOIN {{current_prices}} USING (symbol, date)
GROUP BY symbol, freq, period_end
