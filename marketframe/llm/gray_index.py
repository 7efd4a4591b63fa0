"""Link all 64-bit fingerprints within a Hamming distance, using a Gray-order hierarchical index.

Fingerprints that are adjacent in Gray order share most of their leading bits. Each index node covers
a contiguous range of that order and stores two bitmasks: `ones` for bits set in all its members, and
`zeros` for bits clear in all of them. The masks gain bits at deeper levels, so the differences between
two nodes accumulate, and the pair is pruned once they exceed the maximum distance.

Spark traverses the upper levels with joins, down to pairs of leaves. Tasks traverse the levels within leaves.
Leaves are split by count rather than by value, so a dense cluster of fingerprints spans many leaves.

The index is built for `max_distance + 1` bit rotations. Two close fingerprints agree on all leading
bits in at least one rotation, so any difference in those bits also prunes the pair. This keeps the
number of leaves that each leaf is compared with from growing with the corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.arrays import find_runs
from marketframe.llm.components import EDGE_SCHEMA, build_root_edges, union_sets
from marketframe.llm.frames import broadcast_if_small
from marketframe.workspace import truncate_lineage

_LEAF_SCHEMA = (
    "rotation int, part long, number long, ones long, zeros long, members array<long>"
)
_UPPER_FANOUT_BITS = 5
_PAIRS_PER_BATCH = 2**16


def link_close_fingerprints(
    fingerprints: DataFrame, max_distance: int, leaf_size: int = 8192
) -> DataFrame:
    """Return (`node`, `parent`) edges connecting all `fingerprint` values within `max_distance` bits.

    The edges give the same connected components as the full set of close pairs, but each pair of
    leaves yields fewer edges than it has members.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    leaves = truncate_lineage(_build_leaves(fingerprints, max_distance, leaf_size))
    pairs = _find_candidate_leaf_pairs(leaves.drop("members"), max_distance)
    for side in ("left", "right"):
        members = leaves.select(
            "rotation",
            F.struct("part", "number").alias(side),
            F.col("members").alias(f"{side}_members"),
        )
        pairs = pairs.join(members.hint("merge"), ["rotation", side])
    return pairs.select("rotation", "left_members", "right_members").mapInArrow(
        partial(_link_leaves, max_distance=max_distance), EDGE_SCHEMA
    )


def gray_rank(code: Column) -> Column:
    """Return the position of a 64-bit value in the reflected Gray code, as a signed integer."""
    return F.aggregate(
        F.lit([1, 2, 4, 8, 16, 32]),
        code,
        lambda rank, shift: rank.bitwiseXOR(
            F.call_function("shiftrightunsigned", rank, shift)
        ),
    )


def _leading_bits(max_distance: int) -> int:
    return 64 // (max_distance + 1)


def _build_leaves(
    fingerprints: DataFrame, max_distance: int, leaf_size: int
) -> DataFrame:
    """Sort the rotated fingerprints in Gray order and split them into leaves, numbered within each partition."""

    def split_into_leaves(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        leaf_number = 0
        for batch in batches:
            rotations = batch["rotation"].to_numpy()
            codes = batch["code"].to_numpy()
            for start, size in zip(
                *find_runs(rotations, np.arange(len(codes)) // leaf_size), strict=True
            ):
                members = codes[start : start + size]
                yield pa.record_batch(
                    {
                        "rotation": rotations[[start]],
                        "part": [batch["part"][0].as_py()],
                        "number": [leaf_number],
                        "ones": [np.bitwise_and.reduce(members)],
                        "zeros": [np.bitwise_and.reduce(~members)],
                        "members": [members],
                    }
                )
                leaf_number += 1

    rotations = [i * _leading_bits(max_distance) for i in range(max_distance + 1)]
    return (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("rotation", F.explode(F.lit(rotations)))
        .selectExpr(
            "rotation",
            "(fingerprint << rotation) | (fingerprint >>> (64 - rotation)) AS code",
        )
        .withColumn("rank", gray_rank(F.col("code")))
        .orderBy("rotation", "rank")
        .select("rotation", "code", F.spark_partition_id().alias("part"))
        .mapInArrow(split_into_leaves, _LEAF_SCHEMA)
    )


def _find_candidate_leaf_pairs(leaves: DataFrame, max_distance: int) -> DataFrame:
    """Traverse each rotation's tree to find the `left` and `right` leaves that may contain a close pair."""
    max_partition_id, max_leaf_number, n_leaves = leaves.agg(
        F.max("part"), F.max("number"), F.count("*")
    ).first()
    leaf_number_bits = (max_leaf_number or 0).bit_length()
    levels = [
        leaves.withColumn(
            "node", F.shiftleft("part", leaf_number_bits) + F.col("number")
        )
    ]
    parent = F.shiftright("node", _UPPER_FANOUT_BITS)
    while (
        len(levels) * _UPPER_FANOUT_BITS
        < (max_partition_id or 0).bit_length() + leaf_number_bits
    ):
        children = levels[-1].groupBy("rotation", parent.alias("node"))
        levels.append(
            children.agg(
                F.bit_and("ones").alias("ones"), F.bit_and("zeros").alias("zeros")
            )
        )

    diff_bits = F.expr("(a.ones & b.zeros) | (a.zeros & b.ones)")
    is_candidate = (F.bit_count(diff_bits) <= max_distance) & (
        F.shiftrightunsigned(diff_bits, 64 - _leading_bits(max_distance)) == 0
    )
    pairs = (
        levels[-1]
        .select("rotation", parent.alias("left"), parent.alias("right"))
        .distinct()
    )
    for level in reversed(levels):
        for side, child_alias in (("left", "a"), ("right", "b")):
            node = F.struct("node", "ones", "zeros").alias(child_alias)
            children = level.select("rotation", parent.alias(side), node)
            pairs = pairs.join(
                broadcast_if_small(children, n_leaves), ["rotation", side]
            )
        pairs = pairs.filter(
            (F.col("a.node") <= F.col("b.node")) & is_candidate
        ).select(
            "rotation", F.col("a.node").alias("left"), F.col("b.node").alias("right")
        )

    def decode_leaf_id(side: str) -> Column:
        leaf_number = F.col(side).bitwiseAND(2**leaf_number_bits - 1)
        return F.struct(
            F.shiftright(side, leaf_number_bits).alias("part"),
            leaf_number.alias("number"),
        ).alias(side)

    return pairs.select("rotation", decode_leaf_id("left"), decode_leaf_id("right"))


def _link_leaves(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rotation, *leaves in zip(*batch.columns, strict=True):
            left, right = (leaf.values.to_numpy().view(np.uint64) for leaf in leaves)
            codes, code_indices = np.unique(
                np.concatenate([left, right]), return_inverse=True
            )
            roots = np.arange(len(codes))
            for a, b in _find_close_pairs(left, right, max_distance):
                union_sets(roots, code_indices[a], code_indices[len(left) + b])
            shift = rotation.as_py()
            yield build_root_edges(
                (codes >> shift | codes << (64 - shift) % 64).view(np.int64), roots
            )


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse binary trees over two leaves, and yield the indices of close pairs in bounded batches."""
    height = (max(len(left), len(right)) - 1).bit_length()
    left_levels = _common_bit_masks(left, height)
    right_levels = _common_bit_masks(right, height)
    stack = [(height, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        level, a, b = stack.pop()
        (a_ones, a_zeros), (b_ones, b_zeros) = left_levels[level], right_levels[level]
        in_bounds = (a < len(a_ones)) & (b < len(b_ones))
        a, b = a[in_bounds], b[in_bounds]
        diff_bits = a_ones[a] & b_zeros[b] | a_zeros[a] & b_ones[b]
        is_candidate = np.bitwise_count(diff_bits) <= max_distance
        is_candidate &= diff_bits >> 64 - _leading_bits(max_distance) == 0
        a, b = a[is_candidate], b[is_candidate]
        if level == 0:
            yield a, b
            continue
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        for start in range(0, len(a), _PAIRS_PER_BATCH):
            batch_slice = slice(start, start + _PAIRS_PER_BATCH)
            stack.append((level - 1, a[batch_slice], b[batch_slice]))


def _common_bit_masks(codes: np.ndarray, height: int) -> list[np.ndarray]:
    """Compute each node's masks of common ones and zeros, level by level, bottom-up from the codes."""
    levels = [np.stack([codes, ~codes])]
    for _ in range(height):
        levels.append(
            np.bitwise_and.reduceat(
                levels[-1], np.arange(0, levels[-1].shape[1], 2), axis=1
            )
        )
    return levels
