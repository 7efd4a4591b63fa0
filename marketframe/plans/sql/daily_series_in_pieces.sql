SELECT * FROM {{stock_daily_series}}
