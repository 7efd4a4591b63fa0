"""Counts and checksums of conversation operator outputs, for auditing and comparing runs.

SHA-256 consumes its input sequentially, so all rows for a given checksum go through a single task.
"""

import hashlib
import io
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.llm.chat_format import extract_loss_span_texts
from marketframe.llm.chat_template import BRACKET_TEMPLATE, ChatTemplate
from marketframe.llm.frames import materialize_lookup
from marketframe.llm.prefix_trie import PrefixTrie
from marketframe.llm.repair import BLANK, DELETE, DUPLICATE, INSERT, TRUNCATED

_REPAIR_SCHEMA = """gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
    repaired_sha256 string"""
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_ROWS_PER_BATCH = 10_000
_ID_BITS_PER_LIST = 14


def repair_report(edits: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Summarize each conversation's faults and the repair chosen by `plan_repairs`.

    `gaps` counts missing turn numbers, and `illegal` counts invalid role transitions between adjacent
    turns. `audit` holds the first letter of each edit, and `repaired_sha256` is the checksum of the
    repaired `role:text` lines. Conversations that appear only in `conv_ids` are reported as empty.
    Texts are hashed incrementally, so only the audit string grows with conversation length.
    """
    line = F.when(F.col("edit") != DELETE, F.concat_ws(":", "new_role", "text")).cast(
        "binary"
    )
    role_initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    rows = edits.select(
        "conv_id",
        "step",
        "edit",
        "n_rows",
        "cost",
        "fault",
        "turn",
        role_initial.alias("initial"),
        line.alias("line"),
    )
    if conv_ids is not None:
        rows = rows.unionByName(
            conv_ids.select("conv_id").distinct(), allowMissingColumns=True
        )
    return _fold_in_order(rows, "conv_id", "step", _summarize_edits, _REPAIR_SCHEMA)


def transcript_report(
    transcripts: DataFrame, template: ChatTemplate = BRACKET_TEMPLATE
) -> DataFrame:
    """Summarize each conversation's turns and loss span text, as parsed from its transcripts.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `formatted_chars` is the
    length as a single transcript, so no column depends on how a conversation was split into parts.

    All parts are parsed, and single-part conversations hashed, before the aggregation shuffle. Spark's `sha2`
    takes a single value, so for the final step only, a multipart conversation's texts must fit in one row.
    """
    turns = F.transform(
        template.parse(F.col("transcript")),
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    join_key = F.struct("conv_id").alias("key")
    is_multipart = F.col("is_long")
    multipart_keys = (
        transcripts.where(F.col("part") > 0)
        .select(join_key, F.lit(True).alias("is_long"))
        .distinct()
    )

    def hash_if_single_part(text: Column) -> Column:
        return F.when(is_multipart, text).otherwise(F.sha2(text, 256))

    def finalize_checksum(parts_col: str) -> Column:
        return F.when(is_multipart, F.sha2(F.concat_ws("", parts_col), 256)).otherwise(
            F.concat_ws("", parts_col)
        )

    part = F.struct(
        "part",
        hash_if_single_part(F.concat_ws("", "turns")).alias("turns"),
        hash_if_single_part(F.col("loss")).alias("loss"),
    )
    return (
        transcripts.select("conv_id", "part", "transcript", "loss_spans", join_key)
        .join(materialize_lookup(multipart_keys), "key", "left")
        .withColumns(
            {"turns": turns, "loss": F.concat_ws("", extract_loss_span_texts(template))}
        )
        .groupBy("conv_id", "is_long")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.length("loss")).alias("loss_chars"),
            (
                len(template.begin)
                + F.sum(F.length("transcript") - len(template.begin))
            ).alias("formatted_chars"),
            F.sort_array(F.collect_list(part)).alias("parts"),
        )
        .select(
            "conv_id",
            "n_turns",
            finalize_checksum("parts.turns").alias("turns_sha256"),
            "loss_chars",
            finalize_checksum("parts.loss").alias("loss_sha256"),
            "formatted_chars",
        )
    )


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each node's counts and `ends_sha256`, a checksum of the ids of conversations ending there.

    Non-null ids are sorted ascending and comma-separated. Id ranges are concatenated in parallel,
    so even for the most frequent conversation a single task only hashes a few long lists.
    """
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    id_lists = (
        trie.ends.dropna()
        .groupBy("node_id", F.shiftright("conv_id", _ID_BITS_PER_LIST).alias("range"))
        .agg(joined_ids.alias("ids"))
    )
    checksums = _fold_in_order(
        id_lists, "node_id", "range", _checksum_id_lists, "ends_sha256 string"
    )
    return trie.nodes.join(checksums, "node_id", "left").select(
        *(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        ),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _summarize_edits(rows: Iterable[tuple]) -> tuple:
    fault_counts = Counter()
    audit = io.StringIO()
    checksum = hashlib.sha256()
    separator = b""
    n_gaps = n_invalid_transitions = total_cost = 0
    prev_turn = prev_role_initial = None
    for edit, n_rows, cost, fault, turn, role_initial, line in filter(
        itemgetter(0), rows
    ):
        audit.write(edit[0] * n_rows)
        fault_counts[fault] += n_rows
        total_cost += cost
        if line is not None:
            checksum.update(separator + line)
            separator = b"\n"
        if edit != INSERT:
            if prev_turn is not None:
                n_gaps += max(0, turn - prev_turn - 1)
            if (
                prev_role_initial is not None
                and prev_role_initial + role_initial not in _VALID_ROLE_TRANSITIONS
            ):
                n_invalid_transitions += n_rows
            prev_turn, prev_role_initial = turn, role_initial
    counts = (fault_counts[name] for name in (BLANK, DUPLICATE, TRUNCATED))
    return (
        min(n_gaps, 2**63 - 1),
        *counts,
        n_invalid_transitions,
        total_cost,
        audit.getvalue(),
        checksum.hexdigest(),
    )


def _checksum_id_lists(rows: Iterable[tuple]) -> tuple[str]:
    checksum = hashlib.sha256()
    for i, (ids,) in enumerate(rows):
        checksum.update(b"," + ids if i else ids)
    return (checksum.hexdigest(),)


def _fold_in_order(
    df: DataFrame,
    key_col: str,
    order_col: str,
    fold_fn: Callable[[Iterable[tuple]], tuple],
    schema: str,
) -> DataFrame:
    """Return one row per key by streaming its remaining columns through `fold_fn`, sorted by `order_col`."""
    output_schema = StructType([df.schema[key_col], *StructType.fromDDL(schema)])
    row_type = pa.struct(to_arrow_schema(output_schema))

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        results = (
            (key, *fold_fn(row[1:] for row in group))
            for key, group in groupby(rows, itemgetter(0))
        )
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    sorted_df = df.repartition(key_col).sortWithinPartitions(key_col, order_col)
    return sorted_df.select(key_col, *df.drop(key_col, order_col).columns).mapInArrow(
        fold_partition, output_schema
    )
