WITH months AS (
    SELECT symbol, period_end AS date, adj_close AS close FROM {{resample_prices}} WHERE freq = 'month'
), carried AS (
    SELECT symbol, date, close, cpi,
           last_value(close IGNORE NULLS) OVER by_date AS last_close,
           last_value(cpi IGNORE NULLS) OVER by_date AS last_cpi
    FROM months LEFT JOIN (FROM {{monthly_index}} WHERE series_id = 'headline') USING (date)
    WINDOW by_date AS (PARTITION BY symbol ORDER BY date)
), rates AS (
    SELECT symbol, date, close, cpi,
           last_close / nullif(lag(last_close) OVER by_date, 0) - 1 AS simple_rtn,
           last_cpi / nullif(lag(last_cpi) OVER by_date, 0) - 1 AS inflation_rate
    FROM carried
    WINDOW by_date AS (PARTITION BY symbol ORDER BY date)
)
SELECT *, (simple_rtn + 1) / nullif(inflation_rate + 1, 0) - 1 AS real_rtn FROM rates
