"""Timestamp and calendar period helpers.

All timestamps are `timestamp_ntz` values in UTC, and nothing here depends on the session time zone.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketframe.functions.columns import ColumnOrName, as_column, fully_matches
from marketframe.functions.numbers import truncating_divide

EPOCH = datetime(1970, 1, 1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_TEXT = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_TEXT = _DATE_TEXT + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def time_literal(timestamp: datetime) -> Column:
    """Create a UTC timestamp literal. `lit` would interpret a naive datetime as system local time."""
    utc = timestamp.replace(tzinfo=None) - (timestamp.utcoffset() or timedelta())
    return F.lit(utc.isoformat()).cast("timestamp_ntz")


def from_epoch(count: ColumnOrName, unit: timedelta = MILLISECOND) -> Column:
    """Return the timestamp `count` units after the Unix epoch."""
    return time_literal(EPOCH) + F.lit(unit) * as_column(count)


def to_epoch(time: ColumnOrName, unit: timedelta = MILLISECOND) -> Column:
    """Convert a timestamp to the number of whole units since the Unix epoch."""
    return truncating_divide(as_column(time) - time_literal(EPOCH), F.lit(unit))


def interval_start(time: ColumnOrName, length: timedelta) -> Column:
    """Return the start of the tumbling window containing `time`. Spark allows one time window per projection."""
    return F.window(time, f"{length // MILLISECOND} milliseconds")["start"]


def parse_date(text: ColumnOrName) -> Column:
    """Strictly parse `yyyy-MM-dd`; other formats and invalid dates yield null."""
    text = as_column(text)
    return F.when(fully_matches(text, _DATE_TEXT), text.try_cast("date"))


def parse_time(text: ColumnOrName) -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm:ss`; other formats and invalid timestamps yield null."""
    text = as_column(text)
    return F.when(fully_matches(text, _TIME_TEXT), text.try_cast("timestamp_ntz"))


@dataclass(frozen=True)
class Period:
    """A calendar frequency. Periods are numbered consecutively to simplify gap detection."""

    name: str
    per_year: int
    number: Callable[[ColumnOrName], Column]
    last_day: Callable[[ColumnOrName], Column]


def _make_month_based_period(name: str, months: int) -> Period:
    def get_period_number(date_col: ColumnOrName) -> Column:
        return F.floor(
            ((F.year(date_col) - EPOCH.year) * 12 + F.month(date_col) - 1) / months
        ).cast("int")

    def get_last_day(period: ColumnOrName) -> Column:
        return F.date_sub(
            F.add_months(F.lit(EPOCH.date()), (as_column(period) + 1) * months), 1
        )

    return Period(name, 12 // months, get_period_number, get_last_day)


# Weeks run from Monday to Sunday. 1970-01-01 was a Thursday, hence the three-day offsets.
WEEK = Period(
    "week",
    52,
    number=lambda date_col: F.floor((F.unix_date(date_col) + 3) / 7).cast("int"),
    last_day=lambda period: F.date_from_unix_date(as_column(period) * 7 + 3),
)
MONTH = _make_month_based_period("month", 1)
QUARTER = _make_month_based_period("quarter", 3)
YEAR = _make_month_based_period("year", 12)
PERIODS = {period.name: period for period in (WEEK, MONTH, QUARTER, YEAR)}
