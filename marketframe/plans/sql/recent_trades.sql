SELECT * FROM {{polled_trades}} QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_id DESC) <= 500
