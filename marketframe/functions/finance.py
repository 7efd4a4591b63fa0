"""Formulas for returns and volatility. Null operands and division by zero yield null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketframe.functions.columns import ColumnOrName, as_column

TRADING_DAYS_PER_YEAR = 252


def simple_return(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Compute the relative change from `previous` to `value`."""
    return F.try_divide(value, previous) - 1


def log_return(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Compute `ln(value / previous)`, or null if the ratio is not positive."""
    return F.ln(F.try_divide(value, previous))


def amount_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two decimal amounts as doubles to preserve the precision of very small ratios."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def real_return(nominal: ColumnOrName, inflation: ColumnOrName) -> Column:
    """Adjust a nominal simple return for inflation."""
    return simple_return(as_column(nominal) + 1, as_column(inflation) + 1)


def compound(first_rtn: ColumnOrName, second_rtn: ColumnOrName) -> Column:
    """Compound two simple returns."""
    return (1 + as_column(first_rtn)) * (1 + as_column(second_rtn)) - 1


def squared(value: ColumnOrName) -> Column:
    """Return the square of a value."""
    value = as_column(value)
    return value * value


def realized_volatility(log_rtn: ColumnOrName) -> Column:
    """Aggregate: return the square root of the sum of squared log returns (not demeaned), or 0 if there are none."""
    return F.sqrt(F.coalesce(F.sum(squared(log_rtn)), F.lit(0.0)))


def annualize(volatility: ColumnOrName, periods_per_year: float) -> Column:
    """Annualize a per-period volatility."""
    return as_column(volatility) * math.sqrt(periods_per_year)
