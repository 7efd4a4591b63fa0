SELECT symbol, date, close, adj_close, volume
FROM {{current_prices}} SEMI JOIN company_events USING (symbol, date)
