"""Predefined queries. Each takes a SparkSession and the directory of landed tables and returns a DataFrame.

Queries only connect sources to operators. All other parameters are keyword arguments with defaults. Where
supported, `symbols`, `asset_ids`, `start` and `end` filter the input. None disables a filter, an empty
list matches no rows, and `end` is exclusive.
"""

from datetime import datetime

# Default reference time for "current" and "the last 24 hours". No query reads the system clock,
# so reruns are deterministic.
AS_OF = datetime(2024, 3, 1)
AS_OF_DATE = AS_OF.date()
