SELECT * FROM {{trades_ingest}}
