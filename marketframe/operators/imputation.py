"""Impute missing values in a series and evaluate the imputation methods."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import ColumnOrName
from marketframe.functions.finance import squared
from marketframe.operators.ranking import with_sample_flag
from marketframe.operators.series import (
    LastNonNull,
    Series,
    accumulate,
    with_next,
    with_row_number,
    with_previous,
)


def forward_fill(
    df: DataFrame, series: Series, columns: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add copies of `columns` with each null replaced by the previous non-null value."""
    return accumulate(
        df, series, {name: LastNonNull(value) for name, value in columns.items()}
    )


def backward_fill(
    df: DataFrame, series: Series, columns: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add copies of `columns` with each null replaced by the next non-null value.

    Implemented as a forward fill over the reversed series, because Spark rescans an
    unbounded-following window frame for every row.
    """
    return forward_fill(df, series.reversed(), columns)


def with_fills(df: DataFrame, series: Series, column: str) -> DataFrame:
    """Add three imputed copies of `column`: `method_ffill`, `method_bfill` and `method_interpolate`.

    Interpolation is linear in row position, not in elapsed time. It leaves leading gaps null and
    fills trailing gaps with the last non-null value.
    """
    non_null_position = F.when(F.col(column).isNotNull(), F.col("_at"))
    filled = with_row_number(df, series, "_at")
    filled = forward_fill(
        filled, series, {"method_ffill": column, "_from": non_null_position}
    )
    filled = backward_fill(
        filled, series, {"method_bfill": column, "_to": non_null_position}
    )

    prev_value = F.col("method_ffill")
    next_value = F.col("method_bfill")
    fraction = F.try_divide(
        F.col("_at") - F.col("_from"), F.col("_to") - F.col("_from")
    )
    interpolated = F.coalesce(
        prev_value + (next_value - prev_value) * fraction, prev_value
    )
    return filled.withColumn("method_interpolate", interpolated).drop(
        "_at", "_from", "_to"
    )


def interpolate(df: DataFrame, series: Series, column: str) -> DataFrame:
    """Fill nulls in `column` by linear interpolation, as defined in `with_fills`."""
    filled = with_fills(df, series, column).withColumn(
        column, F.col("method_interpolate")
    )
    return filled.select(*df.columns)


def compare_fills(
    df: DataFrame, series: Series, column: str, blanks: int, seed: int
) -> DataFrame:
    """Mask `blanks` random values per series and add the three imputations alongside the original.

    Also adds the `blanked` flag and `<column>_missing`, the masked copy used as the imputation input.
    """
    masked_column = f"{column}_missing"
    flagged = with_sample_flag(df, series, "blanked", blanks, seed)
    masked = flagged.withColumn(masked_column, F.when(~F.col("blanked"), F.col(column)))
    filled = with_fills(masked, series, masked_column)
    return filled.select(
        *masked.columns, "method_bfill", "method_ffill", "method_interpolate"
    )


def score_fills(df: DataFrame, series: Series, column: str) -> DataFrame:
    """Compute each fill method's leave-one-out MAE and RMSE per series, over interior non-null values."""
    observed = df.filter(F.col(column).isNotNull())
    neighbors = with_next(
        with_previous(observed, series, {"_before": column}), series, {"_after": column}
    )
    prev_value = F.col("_before")
    next_value = F.col("_after")
    estimates = {
        "ffill": prev_value,
        "bfill": next_value,
        "interpolate": (prev_value + next_value) / 2,
    }
    return (
        neighbors.dropna(subset=["_before", "_after"])
        .withColumns(
            {method: value - F.col(column) for method, value in estimates.items()}
        )
        .unpivot(list(series.keys), list(estimates), "method", "error")
        .groupBy(*series.keys, "method")
        .agg(
            F.count("*").alias("n_tested"),
            F.avg(F.abs("error")).alias("mae"),
            F.sqrt(F.avg(squared("error"))).alias("rmse"),
        )
    )
