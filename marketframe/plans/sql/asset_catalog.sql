SELECT asset_id, symbol, name FROM assets
