"""Filter and deduplicate the coin quote and search feeds, which can deliver exact duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid_quotes(raw_df: DataFrame) -> DataFrame:
    """Return quotes with a positive price. Duplicates are kept, as they do not affect latest-quote lookups."""
    return raw_df.filter(F.col("price") > 0)


def deduplicate_quotes(raw_df: DataFrame) -> DataFrame:
    """Return distinct quotes with a positive price, for use in sums and counts."""
    return filter_valid_quotes(raw_df).distinct()


def filter_successful_searches(raw_df: DataFrame) -> DataFrame:
    """Return searches that matched a coin. Duplicates are kept."""
    return raw_df.filter(F.col("asset_id").isNotNull())


def deduplicate_searches(raw_df: DataFrame) -> DataFrame:
    """Return distinct searches that matched a coin, for use in counts."""
    return filter_successful_searches(raw_df).distinct()
