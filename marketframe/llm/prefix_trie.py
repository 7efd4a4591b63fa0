"""Build a prefix trie of conversations and measure the tokens saved by prefix sharing.

A node represents a prefix of turns, and its members are the conversations that start with that prefix.
Its id is a 128-bit hash of those turns and their positions, computed block by block. As a result, texts
are read once and never shuffled, and neither long conversations nor common prefixes cause task skew.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.frames import materialize_lookup, materialize_as_parquet
from marketframe.llm.tree_contraction import compute_subtree_totals
from marketframe.llm.turns import (
    WHITE_SPACE,
    cumulative_block_window,
    preceding_blocks_window,
    message_key,
    with_positions,
)

_HASH_HALVES = ("high", "low")
_TOTAL_COLUMNS = ("n_nodes", "n_leaves", "saved_tokens")


class PrefixTrie(NamedTuple):
    """A prefix trie stored as two DataFrames.

    Attributes:
        nodes: One row per `node_id`, with its `parent_id` and `depth`. `conv_id` and `parent_conv_id` are
            the minimum member ids of the node and its parent, and `turn` locates the node's last message
            in `conv_id`. `n_convs` counts members, `n_children` counts children and `n_tokens` counts the
            tokens in the last message. `n_nodes`, `n_leaves` and `saved_tokens` are subtree totals that
            include the node itself. Saved tokens are those skipped by processing each node once instead
            of once per member.
        ends: One row per `conv_id`, with the `node_id` at which the conversation ends.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    conversations: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
) -> PrefixTrie:
    """Build a prefix trie from conversation rows with `conv_id`, `turn`, `role` and `text` columns.

    The root has depth 0, no text and every conversation as a member. `conv_ids` may list additional
    conversations; those without rows end at the root. `tokens` is a row's token count, by default its
    word count, and must be the same for identical texts.

    Null turns sort first, and ties on `turn` are broken by `message_key`. A duplicate row counts as an
    extra turn. Null roles and texts are treated as empty, and texts are compared in full regardless of
    length. Rows with a null `conv_id` form one conversation, which is a node's minimum member only if it
    is the sole member. Other columns are ignored. With no conversations, the trie has no nodes, not
    even a root.
    """
    if tokens is None:
        tokens = F.regexp_count("text", F.lit(f"[^{WHITE_SPACE}]+"))
    token_count = F.zeroifnull(tokens).cast("long").alias("n_tokens")
    turns_df = materialize_as_parquet(
        conversations.select(
            "conv_id", "turn", message_key().alias("message"), token_count
        )
    )
    visits_df = materialize_as_parquet(
        _get_node_visits(turns_df).unionByName(
            _get_root_visits(turns_df, conv_ids), allowMissingColumns=True
        )
    )
    nodes_df = materialize_as_parquet(
        visits_df.groupBy("node_id", "parent_id", "depth").agg(
            F.min("conv_id").alias("conv_id"),
            F.min_by("turn", "conv_id").alias("turn"),
            F.count("*").alias("n_convs"),
            F.max("n_tokens").alias("n_tokens"),
        )
    )
    linked_nodes_df = materialize_as_parquet(_with_parent_and_child_info(nodes_df))
    forest_df = linked_nodes_df.withColumns(
        {
            "node": F.struct("depth", "conv_id"),
            "parent": F.expr(
                "IF(depth > 0, struct(depth - 1 AS depth, parent_conv_id AS conv_id), NULL)"
            ),
            "n_nodes": F.lit(1).cast("long"),
            "n_leaves": (F.col("n_children") == 0).cast("long"),
            "saved_tokens": (F.col("n_convs") - 1) * F.col("n_tokens"),
        }
    )
    subtree_totals_df = forest_df.drop(*_TOTAL_COLUMNS).join(
        compute_subtree_totals(forest_df, _TOTAL_COLUMNS), "node"
    )
    return PrefixTrie(
        subtree_totals_df.select(*linked_nodes_df.columns, *_TOTAL_COLUMNS),
        visits_df.filter("is_last").select("conv_id", "node_id"),
    )


def _get_node_visits(turns: DataFrame) -> DataFrame:
    """Return the trie node that each conversation reaches at each turn.

    A node's id is the XOR of its per-turn hashes, so blocks can be hashed independently.
    """
    turn_hashes = {
        half: F.xxhash64(F.lit(half), "place", "message.role", "message.checksum")
        for half in _HASH_HALVES
    }
    hashed_turns_df = with_positions(turns).withColumns(turn_hashes)
    preceding_hashes_df = (
        hashed_turns_df.groupBy("block")
        .agg(*(F.bit_xor(half).alias(half) for half in _HASH_HALVES))
        .select(
            "block",
            *(
                F.bit_xor(half).over(preceding_blocks_window()).alias(f"earlier_{half}")
                for half in _HASH_HALVES
            ),
        )
        .dropna()
    )
    node_hashes = {
        half: F.col(f"within_{half}").bitwiseXOR(F.zeroifnull(f"earlier_{half}"))
        for half in _HASH_HALVES
    }
    return (
        hashed_turns_df.withColumns(
            {
                f"within_{half}": F.bit_xor(half).over(cumulative_block_window())
                for half in _HASH_HALVES
            }
        )
        .join(preceding_hashes_df, "block", "left")
        .select(
            F.struct(*(value.alias(half) for half, value in node_hashes.items())).alias(
                "node_id"
            ),
            F.struct(
                *(
                    value.bitwiseXOR(F.col(half)).alias(half)
                    for half, value in node_hashes.items()
                )
            ).alias("parent_id"),
            (F.col("place") + 1).alias("depth"),
            *("conv_id", "turn", "n_tokens", "is_last"),
        )
    )


def _get_root_visits(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    members_df = turns.select("conv_id", F.lit(False).alias("is_last"))
    if conv_ids is not None:
        members_df = members_df.union(conv_ids.select("conv_id", F.lit(True)))
    zero = F.lit(0).cast("long")
    root_columns = {
        "node_id": F.struct(*(zero.alias(half) for half in _HASH_HALVES)),
        "depth": zero,
        "n_tokens": zero,
    }
    return (
        members_df.groupBy("conv_id")
        .agg(F.bool_and("is_last").alias("is_last"))
        .withColumns(root_columns)
    )


def _with_parent_and_child_info(nodes: DataFrame) -> DataFrame:
    """Add `n_children` and `parent_conv_id`. A single-member parent shares its child's `conv_id` and needs no lookup."""
    child_counts_df = nodes.groupBy(F.col("parent_id").alias("node_id")).agg(
        F.count("*").alias("n_children")
    )
    shared_nodes_df = nodes.filter("n_convs > 1").selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    return (
        nodes.join(materialize_lookup(shared_nodes_df), "parent_id", "left")
        .join(child_counts_df, "node_id", "left")
        .withColumn(
            "parent_conv_id",
            F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")),
        )
        .withColumn("n_children", F.zeroifnull("n_children"))
    )
