SELECT * FROM {{current_prices}}
