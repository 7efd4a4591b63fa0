SELECT symbol, CAST(make_timestamp(time_ms * 1000) AS DATE) AS trade_date, quote_qty,
       list_transform([price, qty, quote_qty],
           lambda text: NOT regexp_full_match(coalesce(text, ''), '(-?[0-9]{1,10}([.][0-9]{1,8})?)?')) AS junk,
       list_contains(junk, true) AS has_junk,
       has_junk OR list_bool_or(list_transform([price, qty, quote_qty],
           lambda text: coalesce(text, '') = '' OR text LIKE '-%')) AS is_unusable
FROM (SELECT DISTINCT symbol, trade_id, time_ms, price, qty, quote_qty FROM trades)
