WITH bars AS {{time_bars}}, clock AS (
    SELECT symbol, unnest(generate_series(min(bar_start), max(bar_start), INTERVAL 1 MINUTE)) AS bar_start
    FROM bars
    GROUP BY symbol
)
SELECT symbol, bar_start, close,
       last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_start) AS filled_close,
       coalesce(vol, 0) AS vol, coalesce(cnt, 0) AS cnt
FROM clock LEFT JOIN bars USING (symbol, bar_start)
