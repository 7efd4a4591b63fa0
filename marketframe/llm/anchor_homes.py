"""Find the anchors in each text block that occur in multiple documents, and the first occurrence of each.

Blocks report their anchors to hash buckets, which respond with the home partition of each shared anchor.
Occurrences are shuffled as packed records, one row per (sender, bucket) pair. With as many buckets as
blocks, a large corpus would degrade to one row per record, so the shuffle runs in stages: a relay
pre-aggregates the anchors from a bounded number of senders and forwards them to a bounded number of finer
buckets. Every group then holds about as many records as one block, even if an anchor occurs in all blocks.
"""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    find_runs,
    unpack_bytes,
)

PACKED_SCHEMA = "sender long, bucket long, records binary"
# A corpus location packs the block ID into the high bits and the segment index within it into the low bits.
SEGMENT_BITS = 16
COPIES_PER_SALT = 512

_HASH_BITS = 32
# A home partition key packs a location into the high bits and log4 of its salt count into the low bits.
_SALT_BITS = 4


class ShuffleStage(NamedTuple):
    """One stage of the anchor shuffle, for a corpus of at most `2**block_bits` blocks.

    Each sender covers `2**sender_bits` blocks, and the top `bucket_bits` of an anchor determine its
    bucket. Packed records omit the bits implied by their row's sender and bucket.
    """

    block_bits: int
    sender_bits: int
    bucket_bits: int

    @property
    def anchor_bits(self) -> int:
        return self.block_bits + _HASH_BITS

    def report(
        self,
        sender: int,
        anchors: np.ndarray,
        locations: np.ndarray,
        counts: np.ndarray,
    ) -> pa.Table:
        """Encode a sender's anchors (sorted ascending) with their first locations and occurrence counts."""
        fields = [locations, np.minimum(counts, 2 ** self._report_bits[1] - 1)]
        return self._pack(
            np.full(len(anchors), sender), anchors, fields, self._report_bits
        )

    def read_reports(self, reports: pa.Table) -> list[np.ndarray]:
        """Decode reports into senders, anchors, locations and occurrence counts."""
        senders, anchors, locations, counts = self._unpack(reports, self._report_bits)
        return [senders, anchors, senders << self._report_bits[0] | locations, counts]

    def answer(
        self, reports: pa.Table, shared_anchors: np.ndarray, partition_keys: np.ndarray
    ) -> pa.Table:
        """Encode responses that give each sender the partition keys of the `shared_anchors` it reported."""
        senders, anchors, _, _ = self.read_reports(reports)
        indices = (
            pc.index_in(anchors, pa.array(shared_anchors)).fill_null(-1).to_numpy()
        )
        return self._pack(
            senders[indices >= 0],
            anchors[indices >= 0],
            [partition_keys[indices[indices >= 0]]],
            self._answer_bits,
        )

    def read_answers(self, responses: pa.Table) -> list[np.ndarray]:
        """Decode responses into anchors and partition keys."""
        return self._unpack(responses, self._answer_bits)[1:]

    @property
    def _report_bits(self) -> list[int]:
        return [self.sender_bits + SEGMENT_BITS, self.sender_bits + 8]

    @property
    def _answer_bits(self) -> list[int]:
        return [self.block_bits + SEGMENT_BITS + _SALT_BITS]

    def _pack(
        self,
        senders: np.ndarray,
        anchors: np.ndarray,
        fields: list[np.ndarray],
        field_bits: list[int],
    ) -> pa.Table:
        suffix_bits = self.anchor_bits - self.bucket_bits
        columns = [
            (values & 2**width - 1)
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : math.ceil(width / 8)]
            for values, width in zip(
                [anchors, *fields], [suffix_bits, *field_bits], strict=True
            )
        ]
        records, (run_starts, run_lengths) = np.hstack(columns), find_runs(
            senders, anchors >> suffix_bits
        )
        packed = pack_bytes(records, run_lengths * records.shape[1])
        return pa.table(
            {
                "sender": senders[run_starts],
                "bucket": anchors[run_starts] >> suffix_bits,
                "records": packed,
            }
        )

    def _unpack(self, table: pa.Table, field_bits: Sequence[int]) -> list[np.ndarray]:
        suffix_bits = self.anchor_bits - self.bucket_bits
        field_offsets = lengths_to_offsets(
            [math.ceil(width / 8) for width in (suffix_bits, *field_bits)]
        )
        data, offsets = unpack_bytes(table["records"])
        records = data.reshape(-1, field_offsets[-1])
        record_counts = np.diff(offsets) // field_offsets[-1]
        words = np.zeros((len(field_bits) + 1, len(records), 8), np.uint8)
        for word, (start, stop) in zip(words, pairwise(field_offsets), strict=True):
            word[:, : stop - start] = records[:, start:stop]
        suffixes, *fields = words.view("<i8")[..., 0]
        senders, buckets = (
            table[name].to_numpy().repeat(record_counts)
            for name in ("sender", "bucket")
        )
        return [senders, buckets << suffix_bits | suffixes, *fields]


def plan_shuffle_stages(n_blocks: int, fan_out_bits: int) -> list[ShuffleStage]:
    """Plan the fewest stages that end with one bucket per block, given a maximum fan-out of `2**fan_out_bits`."""
    block_bits = (n_blocks - 1).bit_length()
    n_stages = max(1, math.ceil(block_bits / fan_out_bits))
    return [
        ShuffleStage(block_bits, *bits)
        for bits in pairwise(block_bits * i // n_stages for i in range(n_stages + 1))
    ]


def get_salt_counts(partition_keys: np.ndarray) -> np.ndarray:
    """Decode the salt count of each partition key, which is based on its anchors' occurrence counts."""
    return 4 ** (partition_keys & 2**_SALT_BITS - 1)


def assign_anchor_partitions(
    reports: DataFrame, stage: ShuffleStage, *remaining_stages: ShuffleStage
) -> DataFrame:
    """Return the responses to a stage's reports: the partition key of each anchor found in multiple documents."""
    if not remaining_stages:
        return reports.groupBy("bucket").applyInArrow(
            lambda group: _resolve_shared_anchors(group, stage), PACKED_SCHEMA
        )
    next_stage = remaining_stages[0]

    def forward_reports(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return next_stage.report(
            key[0].as_py(), *_aggregate_anchor_reports(group, stage)
        )

    def route_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        return stage.answer(group, *next_stage.read_answers(responses))

    relay_reports = reports.withColumn(
        "relay", F.shiftright("sender", next_stage.sender_bits - stage.sender_bits)
    )
    relay_groups = relay_reports.repartition("relay", "bucket").groupBy(
        "relay", "bucket"
    )
    responses = assign_anchor_partitions(
        relay_groups.applyInArrow(forward_reports, PACKED_SCHEMA), *remaining_stages
    )
    keyed_responses = responses.withColumn(
        "asked", F.shiftright("bucket", next_stage.bucket_bits - stage.bucket_bits)
    )
    return relay_groups.cogroup(
        keyed_responses.groupBy("sender", "asked")
    ).applyInArrow(route_responses, PACKED_SCHEMA)


def _aggregate_anchor_reports(
    reports: pa.Table, stage: ShuffleStage
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct anchors in ascending order, with the first location and total count of each."""
    _, anchors, locations, counts = stage.read_reports(reports)
    order = anchors.argsort()
    run_starts, _ = find_runs(anchors[order])
    return (
        anchors[order[run_starts]],
        np.minimum.reduceat(locations[order], run_starts),
        np.add.reduceat(counts[order], run_starts),
    )


def _resolve_shared_anchors(reports: pa.Table, stage: ShuffleStage) -> pa.Table:
    anchors, locations, counts = _aggregate_anchor_reports(reports, stage)
    partition_keys = locations << _SALT_BITS | np.searchsorted(
        COPIES_PER_SALT * 4 ** np.arange(2**_SALT_BITS - 1), counts
    )
    return stage.answer(reports, anchors[counts > 1], partition_keys[counts > 1])
