SELECT * FROM {{time_bars}}
