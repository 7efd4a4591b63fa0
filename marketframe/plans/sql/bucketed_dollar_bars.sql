SELECT * FROM {{dollar_bars}}
