SELECT 'stock_daily_series' AS job, count(*) AS row_count FROM {{stock_daily_series}}
UNION ALL SELECT 'crypto_daily_series', count(*) FROM {{crypto_daily_series}}
UNION ALL SELECT 'intraday_series', count(*) FROM {{intraday_series}}
UNION ALL SELECT 'series_metadata', count(*) FROM {{series_metadata}}
UNION ALL SELECT 'exchange_rate_quotes', count(*) FROM {{exchange_rate_quotes}}
UNION ALL SELECT 'quarterly_earnings', count(*) FROM {{quarterly_earnings}}
UNION ALL SELECT 'ipo_calendar', count(*) FROM {{ipo_calendar}}
UNION ALL SELECT 'ohlc_candles', count(*) FROM {{ohlc_candles}}
UNION ALL SELECT 'recent_trades', count(*) FROM {{recent_trades}}
UNION ALL SELECT 'trending_response_coins', count(*) FROM {{trending_response_coins}}
UNION ALL SELECT 'flatten_wide_prices', count(*) FROM {{flatten_wide_prices}}
UNION ALL SELECT 'payload_rejects', count(*) FROM {{payload_rejects}}
