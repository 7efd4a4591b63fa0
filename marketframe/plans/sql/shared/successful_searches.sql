SELECT DISTINCT * FROM coin_searches WHERE asset_id IS NOT NULL
