"""Helpers for column arguments, predicates and aggregates."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_allowed(value: ColumnOrName, allowed: Collection[str] | None) -> Column:
    """Check membership in an optional allowlist; None allows every value."""
    return F.lit(True) if allowed is None else as_column(value).isin(list(allowed))


def in_date_range(
    date_col: ColumnOrName, start: date | None, end: date | None
) -> Column:
    """Check whether a date is in `[start, end)`; None leaves that side unbounded."""
    date_col = as_column(date_col)
    return (date_col >= start if start else F.lit(True)) & (
        date_col < end if end else F.lit(True)
    )


def fully_matches(text: ColumnOrName, pattern: str) -> Column:
    """Match a regex against the entire string. Unlike `$`, this does not allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def first_known(value: ColumnOrName, order: ColumnOrName) -> Column:
    """Aggregate: return the first non-null value by `order`."""
    return F.min_by(value, F.when(as_column(value).isNotNull(), as_column(order)))


def last_known(value: ColumnOrName, order: ColumnOrName) -> Column:
    """Aggregate: return the last non-null value by `order`."""
    return F.max_by(value, F.when(as_column(value).isNotNull(), as_column(order)))
