SELECT DISTINCT * FROM coin_quotes WHERE price > 0
