SELECT * EXCLUDE (fetched_at) FROM {{daily_stock_bars}}
