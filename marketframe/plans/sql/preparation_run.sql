SELECT 'daily_returns' AS job, count(*) AS row_count FROM {{daily_returns}}
UNION ALL SELECT 'real_monthly_returns', count(*) FROM {{real_monthly_returns}}
UNION ALL SELECT 'annualized_realized_volatility', count(*) FROM {{annualized_realized_volatility}}
UNION ALL SELECT 'cpi_imputation_comparison', count(*) FROM {{cpi_imputation_comparison}}
UNION ALL SELECT 'prices_in_eur', count(*) FROM {{prices_in_eur}}
UNION ALL SELECT 'time_bars', count(*) FROM {{time_bars}}
UNION ALL SELECT 'tick_bars', count(*) FROM {{tick_bars}}
UNION ALL SELECT 'volume_bars', count(*) FROM {{volume_bars}}
UNION ALL SELECT 'dollar_bars', count(*) FROM {{dollar_bars}}
