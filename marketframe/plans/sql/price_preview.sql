-- Shifting the decimal point in the text keeps a half exactly a half.
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) AS INTEGER) AS position, date,
       round_even(CAST(open || 'e3' AS DOUBLE), 0) / 1000 AS open,
       round_even(CAST(high || 'e3' AS DOUBLE), 0) / 1000 AS high,
       round_even(CAST(low || 'e3' AS DOUBLE), 0) / 1000 AS low,
       round_even(CAST(close || 'e3' AS DOUBLE), 0) / 1000 AS close,
       round_even(CAST(adj_close || 'e3' AS DOUBLE), 0) / 1000 AS adj_close
FROM {{current_prices}}
QUALIFY position <= 5
