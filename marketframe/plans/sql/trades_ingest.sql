SELECT symbol, trade_id, CAST(ts AS DATE) AS trade_date, ts, price, qty, quote_qty FROM {{valid_trades}}
