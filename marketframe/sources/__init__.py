"""Read landed data and turn it into clean, typed tables."""
