"""Extract text fragments that may share a substring, and key them so that matches are co-located.

Every window of `length` bytes has an anchor, a substring of over half its length that depends only
on the window's bytes (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024). Equal windows have
equal anchors, and consecutive windows usually share one, so the anchor hashes are about half the
size of the text. A window can only be a duplicate if its anchor occurs in at least two documents.

Each shared anchor is assigned a home partition, keyed by the corpus segment where it first occurs.
The anchors of a duplicated passage share that key, so the passage is shuffled as a few long fragments
rather than one window at a time. Hash collisions only produce extra candidates.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketframe.llm.anchor_homes import (
    COPIES_PER_SALT,
    PACKED_SCHEMA,
    SEGMENT_BITS,
    ShuffleStage,
    assign_anchor_partitions,
    plan_shuffle_stages,
    get_salt_counts,
)
from marketframe.llm.arrays import (
    ranges_to_mask,
    pack_bytes,
    concat_ranges,
    find_runs,
    unpack_bytes,
)

_SEED_BYTES = 7
_SEGMENT_BYTES = 512
_MAX_FRAGMENT_BYTES = 4096
# This many fragments from one block for one partition key indicates skew rather than a few near-duplicates.
_SKEW_THRESHOLD = 12
_WINDOWS_PER_BATCH = 2**15
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_FRAGMENT_SCHEMA = "home long, salt long, is_split boolean, doc_id long, block long, start long, text binary"


class TextBlock:
    """The documents of a block, concatenated in a deterministic order regardless of input order."""

    def __init__(self, docs: pa.Table) -> None:
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.data, self.offsets = unpack_bytes(self.docs["text"])

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the `docs` row containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the ID of the document containing each byte position."""
        return self.docs["doc_id"].fill_null(0).to_numpy()[self.rows_at(positions)]


def find_candidate_fragments(
    blocks: DataFrame, length: int, n_blocks: int, fan_out_bits: int
) -> DataFrame:
    """Return fragments covering every potentially duplicated window, given documents with a `block` column.

    Each fragment has its `text`, `doc_id`, `block` and `start` offset within the block. Fragments
    with equal windows share the partition key `home`. Skewed keys are split by `salt`, and each of
    the resulting groups contains a fragment flagged `is_split`.
    """
    first_stage, *remaining_stages = plan_shuffle_stages(n_blocks, fan_out_bits)
    reports = blocks.groupBy("block").applyInArrow(
        lambda key, docs: _list_anchors(
            key[0].as_py(), TextBlock(docs), length, first_stage
        ),
        PACKED_SCHEMA,
    )
    cogrouped = blocks.groupBy("block").cogroup(
        assign_anchor_partitions(reports, first_stage, *remaining_stages).groupBy(
            "sender"
        )
    )
    return cogrouped.applyInArrow(
        lambda key, docs, responses: _extract_fragments(
            key[0].as_py(), TextBlock(docs), responses, length, first_stage
        ),
        _FRAGMENT_SCHEMA,
    )


def sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def word_offsets(length: int) -> list[int]:
    """Return the offsets of the 8-byte words that cover exactly `length` bytes."""
    return [*range(0, length - 8, 8), length - 8]


def _find_anchor_runs(
    block: TextBlock, length: int, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and `hash_bits`-bit anchor hash of each run of windows sharing an anchor."""
    n_candidates = (length - _SEED_BYTES + 1) // 2
    is_eligible = np.asarray(block.docs["doc_id"].is_valid(), bool) & (
        np.diff(block.offsets) >= length
    )
    stops = block.offsets[1:] - length + 1
    is_window_start = ranges_to_mask(
        block.offsets[:-1][is_eligible], stops[is_eligible], len(block.data)
    )
    words = sliding_uint64_words(block.data)

    runs = [np.zeros((3, 0), np.int64)]
    n_windows = len(block.data) - length + 1
    for batch_start in range(0, n_windows, _WINDOWS_PER_BATCH):
        batch_size = min(_WINDOWS_PER_BATCH, n_windows - batch_start)
        minimizers = _find_minimizers(
            words[batch_start : batch_start + batch_size + 2 * n_candidates - 1],
            2 * n_candidates,
        )
        # The anchor starts at the minimizer if it fits in the window, otherwise `n_candidates` bytes earlier.
        anchors = minimizers - n_candidates * (
            minimizers - np.arange(batch_size) >= n_candidates
        )
        anchors[~is_window_start[batch_start : batch_start + batch_size]] = -1
        starts, run_lengths = find_runs(anchors)
        runs.append(
            np.stack(
                [batch_start + starts, run_lengths, batch_start + anchors[starts]]
            )[:, anchors[starts] >= 0]
        )
    starts, run_lengths, anchors = np.concatenate(runs, axis=1)

    hashes = np.zeros(len(anchors), np.uint64)
    for offset in word_offsets(length - n_candidates + 1):
        hashes = (hashes ^ words[anchors + offset]) * _GOLDEN_RATIO
        hashes ^= hashes >> 32
    return starts, run_lengths, (hashes >> 64 - hash_bits).view(np.int64)


def _find_minimizers(words: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window of `width` seeds, leftmost on ties."""
    keys = (words << 64 - 8 * _SEED_BYTES) * _GOLDEN_RATIO
    keys = keys.view(np.int64) & ~0xFFFFFFFF | np.arange(len(keys))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return keys & 0xFFFFFFFF


def _list_anchors(
    block_id: int, block: TextBlock, length: int, stage: ShuffleStage
) -> pa.Table:
    """Build a report with one record per distinct anchor in the block."""
    starts, _, anchors = _find_anchor_runs(block, length, stage.anchor_bits)
    order = anchors.argsort()
    doc_indices = block.rows_at(starts)[order]
    starts = starts[order]
    anchors = anchors[order]
    run_starts, counts = find_runs(anchors)
    in_one_document = np.minimum.reduceat(
        doc_indices, run_starts
    ) == np.maximum.reduceat(doc_indices, run_starts)
    segments = (
        np.minimum.reduceat(starts, run_starts) // _SEGMENT_BYTES % 2**SEGMENT_BITS
    )
    return stage.report(
        block_id,
        anchors[run_starts],
        block_id << SEGMENT_BITS | segments,
        np.where(in_one_document, 1, counts),
    )


def _extract_fragments(
    block_id: int,
    block: TextBlock,
    responses: pa.Table,
    length: int,
    stage: ShuffleStage,
) -> pa.Table:
    shared_anchors, partition_keys = stage.read_answers(responses)
    starts, run_lengths, anchors = _find_anchor_runs(block, length, stage.anchor_bits)
    indices = pc.index_in(anchors, pa.array(shared_anchors)).fill_null(-1).to_numpy()
    starts = starts[indices >= 0]
    run_lengths = run_lengths[indices >= 0]
    partition_keys = partition_keys[indices[indices >= 0]]

    skipped_windows = starts + run_lengths - run_lengths.cumsum()
    first_indices, _ = find_runs(
        partition_keys, skipped_windows, starts // _MAX_FRAGMENT_BYTES
    )
    starts = starts[first_indices]
    partition_keys = partition_keys[first_indices]
    lengths = np.add.reduceat(run_lengths, first_indices) + length - 1
    salts, is_split = _assign_salts(
        block_id, starts, partition_keys, 2**stage.block_bits
    )
    return pa.table(
        {
            "home": partition_keys,
            "salt": salts,
            "is_split": is_split,
            "doc_id": block.ids_at(starts),
            "block": np.full(len(starts), block_id),
            "start": starts,
            "text": pack_bytes(block.data[concat_ranges(starts, lengths)], lengths),
        }
    )


def _assign_salts(
    block_id: int, starts: np.ndarray, partition_keys: np.ndarray, n_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fragment's salt and whether its home partition is split across tasks.

    A partition key encodes how frequent its anchors are. It can still receive far more fragments, from
    many anchors or one repetitive text, so a block with many fragments for one key uses extra salts.
    The first of them keeps the default salt range, so that an otherwise unsalted partition sees the split.
    """
    _, first_indices, inverse, counts = np.unique(
        partition_keys, return_index=True, return_inverse=True, return_counts=True
    )
    default_salt_counts = get_salt_counts(partition_keys)
    skew_salt_counts = np.where(
        counts >= _SKEW_THRESHOLD,
        np.maximum(counts, counts * n_blocks // COPIES_PER_SALT),
        1,
    )[inverse]
    salt_counts = np.maximum(default_salt_counts, skew_salt_counts)
    is_split, salt_counts[first_indices] = (
        salt_counts > 1,
        default_salt_counts[first_indices],
    )
    hashes = ((block_id << 32 | starts).view(np.uint64) * _GOLDEN_RATIO >> 32).view(
        np.int64
    )
    return hashes % salt_counts, is_split
