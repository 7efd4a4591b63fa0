SELECT * EXCLUDE (bar_type) FROM {{threshold_bars}} WHERE bar_type = 'dollar'
