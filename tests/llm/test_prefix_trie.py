"""Tests for the prefix trie and tree contraction against reference implementations. All chat turns are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from marketframe.llm.conversation_reports import trie_report
from marketframe.llm.prefix_trie import build_trie
from marketframe.llm.tree_contraction import contract_forest, compute_subtree_totals
from tests.llm import plain_conversations as plain
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_rows

NODE_SCHEMA = "struct<depth: long, number: long>"


def make_forest(spark, parents):
    """Build a forest DataFrame where node n has value n and parent `parents[n]`. Parents must precede children."""
    nodes, child_counts = [], Counter(parents)
    for index, parent in enumerate(parents):
        nodes.append((0 if parent is None else nodes[parent][0] + 1, index))
    rows = [
        (nodes[n], None if parent is None else nodes[parent], child_counts[n], n)
        for n, parent in enumerate(parents)
    ]
    return make_df(
        spark,
        rows,
        f"node {NODE_SCHEMA}, parent {NODE_SCHEMA}, n_children long, value long",
    )


def make_conversations_df(spark, rows):
    return make_df(spark, rows, plain.TURNS_SCHEMA)


def test_subtree_totals_match_reference_on_deep_and_wide_trees(spark):
    rng = random.Random(3)
    parents = [None, None, None, 1]
    for index in range(4, 500):
        parents.append(rng.choice([index - 1] * 8 + [1, 2, rng.randrange(1, index)]))
    expected = list(range(len(parents)))
    for index in reversed(range(3, len(parents))):
        expected[parents[index]] += expected[index]
    totals = compute_subtree_totals(make_forest(spark, parents), ["value"])
    assert_same_rows(totals.select("node.number", "value"), list(enumerate(expected)))


def test_contraction_halves_caterpillar_tree_each_round(spark):
    spine_parents = [None, *range(63)]
    rounds = contract_forest(
        make_forest(spark, spine_parents + list(range(64))), ["value"]
    )
    assert len(rounds) <= 7
    assert dict(collect_rows(rounds[0].groupBy("fate").count())) == {
        "raked": 64,
        "spliced": 31,
        "stays": 33,
    }


def test_trie_matches_hand_computed_example(spark):
    system_turn = ("system", "Be very brief.")
    conversations = {
        1: [system_turn, ("user", "Hi there")],
        2: [system_turn, ("user", "Bye")],
        3: [system_turn, ("user", "Hi there")],
    }
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    trie = build_trie(
        make_conversations_df(
            spark, [*rows, (None, 0, *system_turn), (None, 5, "user", "No id")]
        )
    )
    columns = "conv_id depth parent_conv_id n_convs n_children n_tokens n_nodes n_leaves saved_tokens".split()
    expected = [
        (1, 0, None, 4, 1, 0, 5, 3, 11),
        (1, 1, 1, 4, 3, 3, 4, 3, 11),
        (1, 2, 1, 2, 0, 2, 1, 1, 2),
        (2, 2, 1, 1, 0, 1, 1, 1, 0),
        (None, 2, 1, 1, 0, 2, 1, 1, 0),
    ]
    assert_same_rows(trie.nodes.select(columns), expected)
    terminal_nodes = trie.ends.join(
        trie.nodes.selectExpr("node_id", "conv_id AS smallest", "turn"), "node_id"
    ).drop("node_id")
    assert_same_rows(terminal_nodes.dropna(), [(1, 1, 10), (2, 2, 10), (3, 1, 10)])


def test_trie_matches_reference(spark, no_broadcasts):
    rng = random.Random(4)
    # Low-cardinality texts produce many shared prefixes. Sparse IDs and turn numbers span many ranges and blocks.
    rows = plain.EDGE_CASE_TURNS + [
        (
            conv_id * 997 + 10,
            turn * (conv_id % 3 * 2000 + 1),
            rng.choice("uuua"),
            rng.choice(["a b", "a b", ""]),
        )
        for conv_id in range(-20, 200)
        for turn in range(rng.randrange(1, 8))
    ]
    conversations_df = with_conflicting_columns(
        make_conversations_df(spark, rows)
    ).repartition(3)
    trie = build_trie(
        conversations_df, make_df(spark, [(1,), (7,), (7,), (100,)], "conv_id long")
    )
    assert_same_rows(
        trie_report(trie),
        plain.build_trie_report(
            {7: [], 100: []} | plain.get_messages_by_conversation(rows)
        ),
    )


def test_different_turn_order_or_role_text_boundary_produces_distinct_nodes(spark):
    conversations = {
        1: [("u", "a"), ("u", "b")],
        2: [("u", "b"), ("u", "a")],
        3: [("ua", ""), ("u", "b")],
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    root = build_trie(
        make_conversations_df(spark, rows), tokens=F.length("text")
    ).nodes.filter("depth = 0")
    assert collect_rows(root.select("n_nodes", "n_leaves", "saved_tokens")) == [
        (7, 3, 0)
    ]


def test_empty_input_produces_empty_trie(spark):
    assert trie_report(build_trie(make_conversations_df(spark, []))).isEmpty()
