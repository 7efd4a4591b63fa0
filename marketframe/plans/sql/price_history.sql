SELECT symbol, date,
       p.open * adj_close / nullif(p.close, 0) AS open,
       p.high * adj_close / nullif(p.close, 0) AS high,
       p.low * adj_close / nullif(p.close, 0) AS low,
       adj_close AS close, volume
FROM {{current_prices}} p
WHERE date >= DATE '2010-01-01' AND date < DATE '2023-10-01'
