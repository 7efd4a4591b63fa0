"""Numeric cleaning and parsing. Invalid input yields null and never raises."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketframe.functions.columns import ColumnOrName, as_column, fully_matches

# Traded amounts are exact decimals, so rounding can never move a trade into another bar.
AMOUNT = DecimalType(18, 8)
AMOUNT_TOTAL = DecimalType(28, 8)
UNITS_PER_AMOUNT = 10**AMOUNT.scale

_AMOUNT_TEXT = r"\d{1,10}+(?:\.\d{1,8}+)?"
_INTEGER_TEXT = r"-?[0-9]+"
_NUMBER_TEXT = r"\s*[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*"


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that window functions and aggregates skip them."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def are_amounts(*texts: ColumnOrName) -> Column:
    """Check whether all strings are unsigned, unpadded decimals that fit `AMOUNT` without rounding.

    The strings are concatenated for a single regex match, which is twice as fast as matching each one.
    """
    parts = [part for text in texts for part in (as_column(text), F.lit(" "))]
    return fully_matches(F.concat(*parts), f"{_AMOUNT_TEXT} " * len(texts))


def is_signed_amount(text: ColumnOrName) -> Column:
    """Check whether a string is a valid amount with an optional minus sign."""
    return fully_matches(text, f"-?{_AMOUNT_TEXT}")


def amount_units(amount: ColumnOrName) -> Column:
    """Convert an amount to fixed-point integer units for exact integer arithmetic."""
    return (as_column(amount) * UNITS_PER_AMOUNT).cast("long")


def from_units(units: ColumnOrName, dtype: DecimalType = AMOUNT) -> Column:
    """Convert an `amount_units` value, or a sum of them, back to an exact decimal amount."""
    return (
        as_column(units).cast(DecimalType(dtype.precision))
        * F.lit(Decimal(1) / UNITS_PER_AMOUNT)
    ).cast(dtype)


def sum_amounts(amount: ColumnOrName) -> Column:
    """Aggregate: return the exact sum of amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(AMOUNT_TOTAL)


def parse_number(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a finite double.

    A plain cast would also accept Java literals such as `1d` and `0x1p3`.
    """
    text = as_column(text)
    return F.when(fully_matches(text, _NUMBER_TEXT), finite(text.try_cast("double")))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign as a bigint."""
    text = as_column(text)
    return F.when(fully_matches(text, _INTEGER_TEXT), text.try_cast("long"))


def parse_count(text: ColumnOrName) -> Column:
    """Parse a number and round it to the nearest bigint; exports write counts as `1200.0` or `1.2e3`."""
    text = as_column(text)
    rounded = text.try_cast("decimal(19,0)").try_cast("long")
    return F.when(fully_matches(text, _NUMBER_TEXT), rounded)


def truncating_divide(value: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward zero.

    `floor(value / divisor)` is not exact: high-precision decimals are rounded before the floor is taken.
    """
    return F.call_function("div", as_column(value), F.lit(divisor))


def floor_divide(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact floor division by a positive integer, so the bucket at zero is as wide as the others."""
    return truncating_divide(as_column(value) - F.pmod(value, F.lit(divisor)), divisor)
