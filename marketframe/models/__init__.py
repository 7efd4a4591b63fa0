"""Models fitted to the data with Spark aggregations. All are deterministic."""
