"""Parse raw trades strictly: invalid amounts cause a whole load to be rejected instead of being skipped.

A null or empty amount counts as missing, not invalid. Any other string is invalid unless it is a decimal,
with an optional minus sign, that fits the amount type exactly.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.numbers import (
    AMOUNT,
    AMOUNT_TOTAL,
    sum_amounts,
    is_signed_amount,
)
from marketframe.functions.times import from_epoch
from marketframe.operators.joins import lookup_join
from marketframe.sources.trades import AMOUNT_COLUMNS, has_valid_amounts
from marketframe.storage.gate import QualityMetrics, write_with_quality_gate
from marketframe.storage.results import DataQualityError, write_result
from marketframe.workspace import truncate_lineage

_LOAD_KEYS = ["symbol", "trade_date"]
_STORED_COLUMNS = ("symbol", "trade_id", "ts", *AMOUNT_COLUMNS, "trade_date")
_INVALID_FLAG_COLUMNS = tuple(f"junk_{name}" for name in AMOUNT_COLUMNS)


def load_by_symbol_and_day(
    raw_df: DataFrame, output: str, max_share: float = 0, fail: bool = False
) -> DataFrame:
    """Publish each symbol-day in full to `<output>/trades`, unless over `max_share` of its trades are invalid.

    Returns the report written to `<output>/loads`. For each symbol and day, it has the invalid count per
    column, the number of trades the bar jobs would skip, and the stored row count and value. Trades are
    staged outside `output`, so rejected ones are never written there. With `fail`, a rejection raises
    `DataQualityError` after the other loads are published. A rerun replaces both tables.
    """
    if not 0 <= max_share <= 1:
        raise ValueError("max_share must be from 0 to 1")
    spark = raw_df.sparkSession
    staged_df = truncate_lineage(_validate_trades(raw_df))
    invalid_share = F.count_if(
        reduce(or_, map(F.col, _INVALID_FLAG_COLUMNS))
    ) / F.count("*")
    loads_df = truncate_lineage(
        staged_df.groupBy(_LOAD_KEYS).agg(
            F.count("*").alias("n_trades"),
            *(F.count_if(name).alias(name) for name in _INVALID_FLAG_COLUMNS),
            F.count_if("is_unusable").alias("n_unusable"),
            (invalid_share <= max_share).alias("published"),
        )
    )
    n_loads, n_published = loads_df.agg(F.count("*"), F.count_if("published")).first()
    accepted_df = lookup_join(
        staged_df,
        loads_df.filter("published").select(_LOAD_KEYS),
        _LOAD_KEYS,
        F.col("trade_id"),
        n_published,
    )
    stored_df = write_result(
        spark,
        lambda: accepted_df.select(*_STORED_COLUMNS),
        output,
        "trades",
        True,
        ["trade_date"],
    )

    totals_df = stored_df.groupBy(_LOAD_KEYS).agg(
        F.count("*").alias("n_stored"), sum_amounts("quote_qty").alias("stored_value")
    )
    zero_filled = {
        "n_stored": F.zeroifnull("n_stored"),
        "stored_value": F.zeroifnull("stored_value").cast(AMOUNT_TOTAL),
    }
    report_df = write_result(
        spark,
        lambda: loads_df.join(totals_df, _LOAD_KEYS, "left").withColumns(zero_filled),
        output,
        "loads",
        True,
    )
    if fail and n_published < n_loads:
        raise DataQualityError(
            f"{n_loads - n_published} of {n_loads} loads hold junk numbers; see {output}/loads"
        )
    return report_df


def load_all_or_nothing(
    raw_df: DataFrame, output: str, max_share: float = 0
) -> QualityMetrics:
    """Publish all trades to `<output>/trades`, or none if over `max_share` are invalid. Reads the input once."""
    invalid_flags = {
        name: F.col(flag)
        for name, flag in zip(AMOUNT_COLUMNS, _INVALID_FLAG_COLUMNS, strict=True)
    }
    return write_with_quality_gate(
        _validate_trades(raw_df),
        invalid_flags,
        max_share,
        output,
        "trades",
        _STORED_COLUMNS,
        ["trade_date"],
    )


def _validate_trades(raw_df: DataFrame) -> DataFrame:
    """Cast and deduplicate trades and add validation flags. Missing or invalid amounts become null."""

    def is_invalid(name: str) -> Column:
        return F.coalesce((F.col(name) != "") & ~is_signed_amount(name), F.lit(False))

    return (
        raw_df.select(
            "symbol",
            "trade_id",
            from_epoch("time_ms").alias("ts"),
            *(
                F.when(is_signed_amount(name), F.col(name).try_cast(AMOUNT)).alias(name)
                for name in AMOUNT_COLUMNS
            ),
            *(
                is_invalid(name).alias(flag)
                for name, flag in zip(
                    AMOUNT_COLUMNS, _INVALID_FLAG_COLUMNS, strict=True
                )
            ),
            (~F.coalesce(has_valid_amounts(), F.lit(False))).alias("is_unusable"),
        )
        .distinct()
        .withColumn("trade_date", F.to_date("ts"))
    )
