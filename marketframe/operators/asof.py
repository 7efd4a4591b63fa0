"""As-of (point-in-time) joins between time series."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.imputation import forward_fill
from marketframe.operators.series import Series


def asof_join(
    left: DataFrame,
    right: DataFrame,
    series: Series,
    output_col: str,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Add the latest row of `right` at or before each row of `left`, as the struct `output_col`.

    Both sides must have the columns of `series`, and `right` must be unique per key and timestamp. The
    struct is null if there is no match within `tolerance`. A descending series matches forward instead.

    The window runs over each key's distinct timestamps rather than its rows, so a block's time span
    bounds its size even when many rows share a timestamp. No pairwise row comparison is needed.
    """
    join_keys = [*series.keys, series.order]
    right_struct = F.struct(
        *(column for column in right.columns if column not in series.keys)
    )
    # With a plain `distinct`, Spark would plan `left` separately for these columns and scan it twice.
    distinct_times = (
        left.groupBy(*join_keys).count().filter(F.col("count") > 0).drop("count")
    )
    timeline = distinct_times.join(
        right.select(*join_keys, right_struct.alias(output_col)), join_keys, "full"
    )
    matches = forward_fill(timeline, series, {output_col: output_col})
    if tolerance is not None:
        time_diff = F.abs(F.col(series.order) - F.col(output_col)[series.order])
        matches = matches.filter(time_diff <= F.lit(tolerance))
    return left.join(matches, join_keys, "left").select(*left.columns, output_col)
