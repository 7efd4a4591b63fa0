"""Exact substring deduplication: remove passages that already occur in an earlier document.

No corpus-wide suffix array is built. `anchors` extracts candidate fragments and assigns those that may
share a window to the same bucket (the `home` column). Each bucket gets a suffix array, in which identical
windows are adjacent; all occurrences except those with the lowest `doc_id` are duplicates.

A bucket with many fragments is sharded across several suffix arrays, and a very large one across several
tasks. Each shard finds its local first occurrences, and a single aggregation selects the global ones.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.anchors import (
    TextBlock,
    find_candidate_fragments,
    word_offsets,
    sliding_uint64_words,
)
from marketframe.llm.arrays import (
    ranges_to_mask,
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    find_runs,
    unpack_bytes,
)
from marketframe.llm.frames import get_shuffle_partitions
from marketframe.llm.suffix_array import build_suffix_arrays

_SUFFIX_ARRAY_BYTES = 2**16
_BYTES_PER_BATCH = 2**20

# Classification of a run of windows: duplicate, first occurrence in its shard, or first in the whole bucket.
_REPEATED, _FIRST_IN_PART, _FIRST = 1, 2, 3
_RUN_SCHEMA = (
    "doc_id long, block long, start long, windows long, verdict byte, text binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame, length: int = 50, block_bytes: int = 2**21, fan_out_bits: int = 12
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs under a lower `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes` (the UTF-8 size), `spans` (the maximal removed byte
    ranges, as `[start, end)`) and `kept` (the remaining bytes). A span may split a multibyte character;
    use `make_valid_utf8` to convert the remainder back to text. Substrings are matched against the original
    input and never cross document boundaries. Repetition within a single document is not removed.

    Documents are processed in blocks of about `block_bytes`, so task memory scales with the block size and
    the longest text. The text is shuffled once, and three passes reuse that shuffle. Each block emits its
    anchors in at most `2**fan_out_bits` rows; with more blocks than that, they need extra shuffle rounds.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not deduplicated
    against each other. A row with a null id is returned intact and causes no removals from other rows.
    Other columns are ignored, and empty input produces an empty result.
    """
    if length < 8:
        raise ValueError("length must be at least 8")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(math.ceil(total_bytes / block_bytes), get_shuffle_partitions(docs))
    doc_hash = F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")))
    blocks = texts.withColumn("block", F.pmod(doc_hash, F.lit(n_blocks))).repartition(
        "block"
    )

    classified_runs = (
        find_candidate_fragments(blocks, length, n_blocks, fan_out_bits)
        .repartition("home", "salt")
        # A total order keeps bucket sharding deterministic across task retries.
        .sortWithinPartitions("home", "block", "start")
        .mapInArrow(partial(_classify_fragment_batches, length=length), _RUN_SCHEMA)
        .repartition("block")
    )
    # Both branches read every row and column of that shuffle, so Spark computes it only once.
    verdicts = classified_runs.unionByName(
        _find_first_occurrences(classified_runs, length), allowMissingColumns=True
    )
    cogrouped = blocks.groupBy("block").cogroup(verdicts.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda rows, runs: _remove_duplicate_spans(TextBlock(rows), runs, length),
        _RESULT_SCHEMA,
    )


def _classify_fragment_batches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = pc.binary_length(batch["text"]).to_numpy().cumsum()
        for start, size in zip(*find_runs(ends // _BYTES_PER_BATCH), strict=True):
            yield _classify_fragments(batch.slice(start, size), length)


def _classify_fragments(fragments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return runs of windows that are duplicates or may occur in another shard. Input must be sorted by `home`."""
    data, offsets = unpack_bytes(fragments["text"])
    buckets = fragments["home"].to_numpy()
    doc_ids = fragments["doc_id"].to_numpy()
    fragment_by_position = np.arange(len(fragments)).repeat(np.diff(offsets))

    bucket_starts, bucket_sizes = find_runs(buckets)
    shard_ids = (
        offsets[:-1] - offsets[bucket_starts].repeat(bucket_sizes)
    ) // _SUFFIX_ARRAY_BYTES
    is_split = (
        shard_ids[bucket_starts + bucket_sizes - 1] > 0
    ) | np.logical_or.reduceat(np.asarray(fragments["is_split"], bool), bucket_starts)
    # The first and last buckets may continue in adjacent batches.
    is_split[[0, -1]] = True

    order = build_suffix_arrays(
        data, np.add.reduceat(np.diff(offsets), find_runs(buckets, shard_ids)[0])
    )
    order = order[
        ranges_to_mask(offsets[:-1], offsets[1:] - length + 1, len(data))[order]
    ]
    words = sliding_uint64_words(data)
    group_starts, group_sizes = find_runs(
        *(words[order + offset] for offset in word_offsets(length))
    )
    fragment_ids = fragment_by_position[order]
    is_duplicate = doc_ids[fragment_ids] > np.minimum.reduceat(
        doc_ids[fragment_ids], group_starts
    ).repeat(group_sizes)

    verdicts = np.zeros(len(data), np.int8)
    verdicts[order] = np.where(
        is_duplicate,
        _REPEATED,
        _FIRST_IN_PART * is_split.repeat(bucket_sizes)[fragment_ids],
    )
    starts, run_lengths = find_runs(verdicts)
    starts, run_lengths = (
        starts[verdicts[starts] > 0],
        run_lengths[verdicts[starts] > 0],
    )
    fragment_ids = fragment_by_position[starts]
    text_bytes = np.where(
        verdicts[starts] == _FIRST_IN_PART, run_lengths + length - 1, 0
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[fragment_ids],
            "block": fragments["block"].take(fragment_ids),
            "start": fragments["start"].to_numpy()[fragment_ids]
            + starts
            - offsets[fragment_ids],
            "windows": run_lengths,
            "verdict": verdicts[starts],
            "text": pack_bytes(data[concat_ranges(starts, text_bytes)], text_bytes),
        }
    )


def _find_first_occurrences(classified_runs: DataFrame, length: int) -> DataFrame:
    """Return one occurrence with the lowest `doc_id` for each distinct window in a sharded bucket."""
    offset = F.col("offset")
    last_offset = (F.col("windows") - 1).cast("int")
    offsets = F.when(
        F.col("verdict") == _FIRST_IN_PART, F.sequence(F.lit(0), last_offset)
    )
    location_columns = {"block": F.col("block"), "start": F.col("start") + offset}
    return (
        classified_runs.withColumn("offset", F.explode(offsets))
        .groupBy(F.substring("text", offset + 1, length))
        .agg(
            *(
                F.min_by(value, "doc_id").alias(name)
                for name, value in location_columns.items()
            )
        )
        .select(
            *location_columns,
            F.lit(1).alias("windows"),
            F.lit(_FIRST).cast("byte").alias("verdict")
        )
    )


def _remove_duplicate_spans(
    block: TextBlock, verdicts: pa.Table, length: int
) -> pa.Table:
    starts, run_lengths = _find_repeated_windows(block, verdicts, length)
    order = starts.argsort()
    starts, ends = starts[order], (starts + run_lengths + length - 1)[order]
    rows = block.rows_at(starts)
    gaps_before = np.cumsum(starts > np.roll(ends, 1))
    group_starts, group_sizes = find_runs(rows, gaps_before)
    starts = starts[group_starts]
    ends = ends[group_starts + group_sizes - 1]
    rows = rows[group_starts]

    n_bytes = np.diff(block.offsets)
    n_removed = np.bincount(rows, ends - starts, len(n_bytes)).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [starts - block.offsets[rows], ends - block.offsets[rows]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.docs["doc_id"],
            "n_bytes": n_bytes,
            "spans": pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(rows, minlength=len(n_bytes))), spans
            ),
            "kept": pack_bytes(
                block.data[~ranges_to_mask(starts, ends, len(block.data))],
                n_bytes - n_removed,
            ),
        }
    )


def _find_repeated_windows(
    block: TextBlock, verdicts: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of duplicate windows. The runs do not overlap."""
    verdict, starts, run_lengths = (
        verdicts[name].to_numpy() for name in ("verdict", "start", "windows")
    )

    def build_window_keys(positions: np.ndarray) -> pa.Array:
        words = sliding_uint64_words(block.data).view("<i8")
        fields = [
            block.ids_at(positions),
            *(words[positions + offset] for offset in word_offsets(length)),
        ]
        return pack_bytes(
            np.column_stack(fields).ravel(), np.full(len(positions), len(fields))
        )

    # A shard's first occurrence is kept only if the global first occurrence has the same id and bytes.
    candidates = concat_ranges(
        starts[verdict == _FIRST_IN_PART], run_lengths[verdict == _FIRST_IN_PART]
    )
    is_retained = pc.is_in(
        build_window_keys(candidates), build_window_keys(starts[verdict == _FIRST])
    )
    duplicates = candidates[~np.asarray(is_retained, bool)]
    return (
        np.concatenate([starts[verdict == _REPEATED], duplicates]),
        np.concatenate([run_lengths[verdict == _REPEATED], np.ones_like(duplicates)]),
    )
