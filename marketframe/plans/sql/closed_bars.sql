SELECT * EXCLUDE (is_closed) FROM {{bars_with_closure}} WHERE is_closed
