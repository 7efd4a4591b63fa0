SELECT symbol, date, open, high, low, close, usd_eur,
       open * usd_eur AS open_eur, high * usd_eur AS high_eur,
       low * usd_eur AS low_eur, close * usd_eur AS close_eur
FROM {{prices_with_rate}}
