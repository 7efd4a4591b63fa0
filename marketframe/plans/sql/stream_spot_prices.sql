SELECT asset_id, currency, price, ts, seq
FROM {{distinct_quotes}}
QUALIFY row_number() OVER (PARTITION BY asset_id, currency ORDER BY ts DESC, seq DESC) = 1
