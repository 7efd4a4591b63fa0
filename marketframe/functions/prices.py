"""Price bar columns."""

from pyspark.sql import Column

from marketframe.functions.numbers import finite

OHLC = ("open", "high", "low", "close")
OHLCV = (*OHLC, "volume")
PRICE_COLUMNS = (*OHLC, "adj_close")


def finite_prices() -> dict[str, Column]:
    """Map each daily price column to an expression that replaces NaN and infinite values with null."""
    return {name: finite(name) for name in PRICE_COLUMNS}
