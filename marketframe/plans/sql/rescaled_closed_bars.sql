SELECT * FROM {{closed_bars}}
