SELECT job, instrument, count(*) AS row_count
FROM (
    SELECT 'price_history' AS job, symbol AS instrument FROM {{price_history}}
    UNION ALL SELECT 'prices_in_eur', symbol FROM {{prices_in_eur}}
    UNION ALL SELECT 'company_profiles', symbol FROM {{company_profiles}}
    UNION ALL SELECT 'corporate_actions', symbol FROM {{corporate_actions}}
    UNION ALL SELECT 'financial_statements', symbol FROM {{financial_statements}}
    UNION ALL SELECT 'earnings_summary', symbol FROM {{earnings_summary}}
    UNION ALL SELECT 'event_calendar', symbol FROM {{event_calendar}}
    UNION ALL SELECT 'spot_stats', asset_id FROM {{spot_stats}}
    UNION ALL SELECT 'recent_trades', symbol FROM {{recent_trades}}
)
GROUP BY job, instrument
