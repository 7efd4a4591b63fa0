"""Identify and order conversation turns without shuffling their text.

Conversations are split into blocks by turn number, so a very long one is spread across many tasks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Word separators: space, and the ASCII range from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

_BLOCK_BITS = 12


def message_key() -> Column:
    """Build a compact, sortable key from a row's `role` and `text`, treating nulls as empty strings.

    The key sorts by role, then by text prefix, then by the first 128 bits of the full text's SHA-256.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    checksum = F.unhex(F.substring(F.sha2(text, 256), 1, 32))
    return F.struct(
        role.alias("role"),
        F.substring(text, 1, 12).alias("opening"),
        checksum.alias("checksum"),
    )


def with_positions(turns: DataFrame) -> DataFrame:
    """Add `place` (the row's 0-based position in its conversation), `is_last` and `block`.

    Rows are ordered by `turn`, nulls first, then by `message`. Rows with a null `conv_id` form one conversation.
    """
    block = F.struct(
        "conv_id", F.shiftright(F.col("turn").cast("long"), _BLOCK_BITS).alias("number")
    )
    turns_with_block = turns.withColumn("block", block)
    block_offsets = (
        turns_with_block.groupBy("block")
        .count()
        .select(
            "block",
            F.zeroifnull(F.sum("count").over(preceding_blocks_window())).alias(
                "before"
            ),
            F.sum("count").over(_blocks(Window.unboundedFollowing)).alias("total"),
        )
    )
    return (
        turns_with_block.withColumn(
            "place", F.row_number().over(cumulative_block_window()) - 1
        )
        .join(block_offsets, "block")
        .withColumn("place", F.col("place") + F.col("before"))
        .withColumn("is_last", F.col("place") == F.col("total") - 1)
        .drop("before", "total")
    )


def cumulative_block_window() -> WindowSpec:
    """Return a window over a block's rows up to and including the current row."""
    return (
        Window.partitionBy("block")
        .orderBy("turn", "message")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def preceding_blocks_window() -> WindowSpec:
    """Return a window over a conversation's preceding blocks. Expects one row per block."""
    return _blocks(-1)


def _blocks(frame_end: int) -> WindowSpec:
    return (
        Window.partitionBy("block.conv_id")
        .orderBy("block.number")
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
