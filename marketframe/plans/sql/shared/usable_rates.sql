SELECT base, quote, date, rate
FROM fx_rates
QUALIFY row_number() OVER (PARTITION BY base, quote, date ORDER BY fetched_at DESC) = 1
    AND isfinite(rate) AND rate > 0
