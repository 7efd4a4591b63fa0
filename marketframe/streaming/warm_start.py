"""Bootstrap the state of a closed-bars stream from historical trades using batch aggregations.

Replaying years of trades would process each symbol in a single task, batch after batch. The final state
only needs totals, the latest bars and the latest gaps, so a hot symbol can be spread across all tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.numbers import UNITS_PER_AMOUNT, amount_units
from marketframe.functions.prices import OHLC
from marketframe.functions.times import to_epoch
from marketframe.operators.closed_bars import TIME, ClosingRules
from marketframe.operators.series import SYMBOL_TRADES, with_previous
from marketframe.streaming.open_bars import OPEN_BARS_SCHEMA, THRESHOLD_SUM_FIELDS
from marketframe.streaming.reordering import BUFFER_SCHEMA, MIN_TRADE_ID

STATE_SCHEMA = f"buffer struct<{BUFFER_SCHEMA}>, open_bars struct<{OPEN_BARS_SCHEMA}>"


def build_initial_states(
    trades: DataFrame, partial_bars: DataFrame, closing: ClosingRules, max_gaps: int
) -> DataFrame:
    """Build a `STATE_SCHEMA` row per `symbol` from the output of `with_lateness` and `build_partial_bars_with_status`.

    No trades are buffered: ids missing from the history are treated as skipped, and are late if they ever arrive.
    """
    latest = trades.groupBy("symbol").agg(
        F.max("trade_id").alias("last_id"), F.max("latest_ms").alias("latest_ms")
    )
    buffer = F.struct("last_id", "horizon", F.coalesce("gaps", F.array()), F.array())
    return (
        latest.join(_get_latest_gaps(trades, max_gaps), "symbol", "left")
        .join(_aggregate_totals_and_open_bars(partial_bars, closing), "symbol")
        .select(
            "symbol",
            buffer.cast(f"struct<{BUFFER_SCHEMA}>").alias("buffer"),
            F.struct("latest_ms", "totals", "bars")
            .cast(f"struct<{OPEN_BARS_SCHEMA}>")
            .alias("open_bars"),
        )
    )


def _get_latest_gaps(trades: DataFrame, max_gaps: int) -> DataFrame:
    """Return each symbol's latest id `gaps`, with `horizon` set to the end of the gap preceding them."""
    lagged = with_previous(
        trades.select("symbol", "trade_id"), SYMBOL_TRADES, {"previous_id": "trade_id"}
    )
    gap_end = F.col("trade_id") - 1
    gap_rank = F.col("age")
    return (
        lagged.withColumn(
            "first", F.coalesce(F.col("previous_id") + 1, F.lit(MIN_TRADE_ID))
        )
        .filter(F.col("first") < F.col("trade_id"))
        .withColumn("age", F.row_number().over(SYMBOL_TRADES.reversed().window()))
        # Spark also applies this limit before the shuffle.
        .filter(gap_rank <= max_gaps + 1)
        .groupBy("symbol")
        .agg(
            F.max(F.when(gap_rank > max_gaps, gap_end)).alias("horizon"),
            F.sort_array(
                F.collect_list(F.when(gap_rank <= max_gaps, F.array("first", gap_end)))
            ).alias("gaps"),
        )
    )


def _aggregate_totals_and_open_bars(
    partial_bars: DataFrame, closing: ClosingRules
) -> DataFrame:
    def to_map(value_col: str, condition: Column) -> Column:
        return F.map_from_entries(
            F.collect_list(F.when(condition, F.struct("bar_type", value_col)))
        )

    sums = {
        name: (F.col(name) * UNITS_PER_AMOUNT).cast("decimal(28,0)")
        for name in ("vol", "value")
    }
    bar = F.struct(
        "bar_id", to_epoch("ts"), *map(amount_units, OHLC), "notional", "cnt", *sums
    )
    sizes = (
        F.when(F.col("bar_type") == rule.name, F.col(THRESHOLD_SUM_FIELDS[rule.amount]))
        for rule in closing.rules
    )
    return (
        partial_bars.withColumns(sums)
        .groupBy("symbol", "bar_type")
        .agg(
            F.sum(F.coalesce(*sizes, F.lit(0))).alias("total"),
            F.sort_array(F.collect_list(F.when(~F.col("is_closed"), bar))).alias(
                "bars"
            ),
        )
        .groupBy("symbol")
        .agg(
            to_map("total", F.col("bar_type") != TIME).alias("totals"),
            to_map("bars", F.lit(True)).alias("bars"),
        )
    )
