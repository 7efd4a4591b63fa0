SELECT * FROM {{threshold_bars}}
