SELECT * EXCLUDE (is_closed) FROM {{bars_with_closure}} WHERE NOT is_closed
