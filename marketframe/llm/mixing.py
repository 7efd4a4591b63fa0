"""Interleave sources so that every prefix of the training order matches their target weights.

This is proportionate-fair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996). Each source is an
infinite stream of blocks, and the mix has one slot per block. For a source with share w, block j
(zero-based) is released at slot floor(j / w) and due before slot ceil((j + 1) / w). Each slot is
assigned to the released block with the earliest deadline. After any t slots, a source's block count
is therefore within one of w * t.
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marketframe.llm.frames import document_key, get_shuffle_partitions
from marketframe.operators.series import Series, RunningSum, accumulate

MAX_SOURCES = 100_000
# The schedule's period is the sum of the integer weights. It is capped because one full period is broadcast.
MAX_PERIOD = 2_000_000
_MIN_TOTAL_WEIGHT = 10_000
_SHUFFLE_KEY_BITS = 62
_ADDED_COLUMNS = (
    "slot",
    "source_block",
    "release",
    "deadline",
    "epoch",
    "source_offset",
)


def compute_temperature_weights(
    docs: DataFrame, exponent: float = 0.5, tolerance: float = 0.002
) -> dict[str | None, int]:
    """Weight each source by its document count raised to `exponent`, rounded with `quantize_weights`.

    An exponent of 1 keeps the natural proportions and 0 makes them uniform. Null counts as its own
    source. Raises `ValueError` if there are more than `MAX_SOURCES` sources.
    """
    counts = docs.groupBy("source").count().limit(MAX_SOURCES + 1).collect()
    if len(counts) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    return quantize_weights(
        {source: count**exponent for source, count in counts}, tolerance
    )


def quantize_weights(
    targets: Mapping[str | None, float], tolerance: float = 0.002
) -> dict[str | None, int]:
    """Round target weights to positive integers, misallocating at most a `tolerance` fraction of the mix.

    The scale is increased until the tolerance is met. Raises `ValueError` if that requires a total
    weight above `MAX_PERIOD`.
    """
    if not targets:
        return {}
    total = math.fsum(targets.values())
    smallest = min(targets.values())
    # Long-tail sources often have the same size, so the error is lowest when that size maps to an integer weight.
    base_scales = (_MIN_TOTAL_WEIGHT, total / smallest)
    for scale in sorted(
        base * 2**doublings
        for base in base_scales
        for doublings in range(MAX_PERIOD.bit_length())
    ):
        if scale < _MIN_TOTAL_WEIGHT:
            continue
        weights = {
            source: max(1, round(scale * target / total))
            for source, target in targets.items()
        }
        if (period := sum(weights.values())) > MAX_PERIOD:
            break
        if (
            math.fsum(
                max(0, weights[source] / period - targets[source] / total)
                for source in targets
            )
            <= tolerance
        ):
            return weights
    raise ValueError(
        f"{MAX_PERIOD} parts cannot keep these weights within {tolerance}; group the small sources first"
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    block_size: int = 8,
    size: Column | None = None,
    slots: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Return documents in training order, one row per use, sampling each `source` according to `weights`.

    Each source's documents are shuffled with `seed` and split into blocks of `block_size` documents.
    If `size` is given, such as a token count, blocks hold `block_size` of those units, and a document
    belongs to the block in which it starts. The mix has `slots` blocks, by default as many as the input
    fills. An exhausted source repeats in the same order as a new `epoch`; surplus documents are unused.

    Adds the block's `slot`, index within its source (`source_block`), `release` and `deadline`, and the
    document's `epoch` and `source_offset`. These overwrite columns of the same names; other columns
    pass through. Rows are sorted by slot and offset.

    A `None` key in `weights` matches the null source. Sources without a positive weight are excluded,
    and the share of a source with no documents is redistributed. A size that is null or below 1
    counts as 1. Null ids and texts are mixed like any others, and duplicate rows are treated as
    distinct. Deadline ties are broken by source name. Empty input produces empty output.
    """
    if (
        block_size < 1
        or len(weights) > MAX_SOURCES
        or any(weight < 0 for weight in weights.values())
    ):
        raise ValueError(
            f"block_size must be positive, with at most {MAX_SOURCES} weights and none negative"
        )
    spark = docs.sparkSession
    source_names = sorted(
        (name for name in weights if weights[name]),
        key=lambda name: (name is None, name),
    )
    source_lookup = pa.table(
        {
            "name": pa.array(source_names, pa.string()),
            "number": pa.array(range(len(source_names)), pa.int64()),
        }
    )
    passthrough_columns = [
        f"`{name.replace('`', '``')}`"
        for name in docs.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    keyed_df = docs.select(
        F.struct(*passthrough_columns).alias("document"),
        "source",
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), document_key()), 64 - _SHUFFLE_KEY_BITS
        ).alias("lottery"),
        F.greatest(F.lit(1), F.lit(1) if size is None else size)
        .cast("long")
        .alias("size"),
    ).join(
        F.broadcast(spark.createDataFrame(source_lookup)),
        F.col("source").eqNullSafe(F.col("name")),
    )

    source_stats = sorted(
        keyed_df.groupBy("number")
        .agg(F.sum("size").alias("units"), F.count("*").alias("rows"))
        .collect()
    )
    integer_weights = _to_integer_ratio(
        [weights[source_names[source.number]] for source in source_stats]
    )
    period = max(1, sum(integer_weights))
    if slots is None:
        slots = math.ceil(sum(source.units for source in source_stats) / block_size)
    schedule = pa.table(
        {
            "number": pa.array([source.number for source in source_stats], pa.int64()),
            "units": pa.array([source.units for source in source_stats], pa.int64()),
            "parts": pa.array(integer_weights, pa.int64()),
            "most_units": pa.array(
                [
                    -(-slots * weight // period) * block_size
                    for weight in integer_weights
                ],
                pa.int64(),
            ),
            "turns": pa.array(schedule_period(integer_weights), pa.list_(pa.int64())),
        }
    )

    # The shuffle key is uniformly distributed, so even the largest source has about 256 documents per bucket.
    bucket_width = 2**_SHUFFLE_KEY_BITS // (
        max((source.rows for source in source_stats), default=0) // 256 + 1
    )
    cumulative_df = accumulate(
        keyed_df,
        Series(("number",), "lottery", (bucket_width, 2**14)),
        {"end": RunningSum("size", LongType())},
    )
    mixed_df = (
        cumulative_df.join(F.broadcast(spark.createDataFrame(schedule)), "number")
        .withColumn("offset", F.col("end") - F.col("size"))
        .filter("offset < most_units")
        .withColumn(
            "epoch",
            F.explode(F.expr("sequence(0L, (most_units - 1 - offset) div units)")),
        )
        .withColumn("source_offset", F.expr("epoch * units + offset"))
        .withColumn("source_block", F.expr(f"source_offset div {block_size}"))
        .withColumns(
            {
                "slot": F.expr(
                    f"(source_block div parts) * {period} + turns[source_block % parts]"
                ),
                "release": F.expr(f"(source_block * {period}) div parts"),
                "deadline": F.expr(
                    f"((source_block + 1) * {period} + parts - 1) div parts"
                ),
            }
        )
        .filter(F.col("slot") < slots)
        .select("document.*", *_ADDED_COLUMNS)
    )
    # Slots are dense, so equal-width range partitions give a global sort without a sampling pass.
    n_partitions = get_shuffle_partitions(docs)
    partition_id = F.expr(f"int(slot div {slots // n_partitions + 1})")
    return mixed_df.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "slot", "source_offset"
    )


def schedule_period(weights: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one period of `sum(weights)` slots, scheduled earliest deadline first."""
    period = sum(weights)
    slots_by_source: list[list[int]] = [[] for _ in weights]
    unreleased = [(0, source) for source in range(len(weights))]
    released: list[tuple[int, int]] = []
    for slot in range(period):
        while unreleased and unreleased[0][0] <= slot:
            _, source = heapq.heappop(unreleased)
            deadline = -(
                -(len(slots_by_source[source]) + 1) * period // weights[source]
            )
            heapq.heappush(released, (deadline, source))
        _, source = heapq.heappop(released)
        slots_by_source[source].append(slot)
        heapq.heappush(
            unreleased,
            (len(slots_by_source[source]) * period // weights[source], source),
        )
    return slots_by_source


def _to_integer_ratio(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers with the same ratio as `weights`."""
    total = sum(map(Fraction, weights))
    shares = [
        (Fraction(weight) / total).limit_denominator(100 * MAX_PERIOD)
        for weight in weights
    ]
    period = math.lcm(*(share.denominator for share in shares))
    if period > MAX_PERIOD or not all(shares):
        raise ValueError(
            f"round the weights so that they make at most {MAX_PERIOD} equal parts"
        )
    return [int(share * period) for share in shares]
