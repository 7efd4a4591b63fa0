SELECT * EXCLUDE (payload_id) FROM {{daily_stock_bars}}
