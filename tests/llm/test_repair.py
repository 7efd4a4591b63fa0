"""Tests for minimum-cost conversation repair. All chat turns are synthetic."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from marketframe.llm.conversation_reports import repair_report
from marketframe.llm.repair import plan_repairs, apply_repairs
from marketframe.llm.repair_search import (
    END,
    START,
    EditCosts,
    find_best_routes,
    branch_and_bound,
    find_feasible_moves,
    generate_row_moves,
    compute_suffix_lower_bounds,
)
from tests.llm import plain_conversations as plain
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows


def make_turns(pattern):
    """Build one turn per role initial in the pattern. Uppercase marks a truncated turn."""
    return [
        (n, plain.ROLES[x.lower()], f"Text {n}" + "." * x.islower())
        for n, x in enumerate(pattern)
    ]


def make_steps(pattern):
    return [
        generate_row_moves(x.lower(), x.isupper(), n == len(pattern) - 1, EditCosts())
        for n, x in enumerate(pattern)
    ]


def search_best_repair(pattern):
    (route,) = find_best_routes(make_steps(pattern), is_first=True)
    return route.cost, route.audit


def make_conversations_df(spark, rows):
    return make_df(spark, rows, plain.TURNS_SCHEMA)


@pytest.mark.parametrize(
    ("shape", "cost", "audit"),
    [
        ("sua", 0, "KKK"),
        ("u", 2, "KI"),
        ("s", 3, "D"),
        ("uu", 2, "KR"),
        ("U", 3, "D"),
        ("st", 4, "KIR"),
    ],
)
def test_search_matches_hand_computed_repairs(shape, cost, audit):
    assert search_best_repair(shape) == (cost, audit)


def test_search_matches_brute_force():
    for pattern in [
        *product("suatUA", repeat=1),
        *product("suatUA", repeat=2),
        "sUu",
        "aat",
        "tsA",
    ]:
        turns = make_turns(pattern)
        assert plain.repair_with_dp(turns) == plain.repair_brute_force(turns)
        assert search_best_repair(pattern) == plain.repair_brute_force(turns)[:2]


def test_search_matches_dynamic_programming_on_all_four_turn_patterns():
    for pattern in product("suatUA", repeat=4):
        assert (
            search_best_repair(pattern) == plain.repair_with_dp(make_turns(pattern))[:2]
        )


def test_lower_bounds_are_admissible_and_prune_most_nodes():
    pattern = "suauuauaAuatuauaauauUaua" * 2
    moves = find_feasible_moves(make_steps(pattern), END)
    bounds = compute_suffix_lower_bounds(moves)
    for i, step in enumerate(moves):
        assert all(
            bounds[i] <= branch_and_bound(moves[i:], [0] * 99, state)[0].cost
            for state in step
        )
    route, n_expanded = branch_and_bound(moves, bounds, START)
    unbounded_route, n_expanded_unbounded = branch_and_bound(
        moves, [0] * len(bounds), START
    )
    assert route == unbounded_route
    assert n_expanded < n_expanded_unbounded / 2


def test_tied_repairs_do_not_cause_combinatorial_explosion():
    moves = find_feasible_moves(make_steps("uaUUa" * 40), END)
    assert (
        branch_and_bound(moves, compute_suffix_lower_bounds(moves), START)[1] < 200**2
    )


@pytest.mark.parametrize("stretch", [4, 64])
def test_report_matches_reference_for_any_segment_length(spark, stretch):
    rows = [
        row
        for conv_id in range(10, 90)
        for row in plain.generate_conversation(conv_id, conv_id % 26)
    ]
    rows += plain.EDGE_CASE_TURNS + [
        (None, 0, "user", "No id."),
        (None, 1, "user", "Nor here."),
    ]
    report_df = repair_report(
        plan_repairs(make_conversations_df(spark, rows).repartition(5), stretch=stretch)
    )
    assert_same_rows(report_df, plain.build_repair_report(rows))


def test_repairs_conversation_spanning_multiple_blocks_and_segments(
    spark, no_broadcasts
):
    rows = [
        (1, turn * 1000, *rest)
        for _, turn, *rest in plain.generate_conversation(1, 400, 0.1)
    ]
    edits_df = plan_repairs(make_conversations_df(spark, rows), stretch=32)
    assert_same_rows(repair_report(edits_df), plain.build_repair_report(rows))
    repaired_rows = collect_rows(apply_repairs(edits_df).orderBy("turn"))
    assert [turn for _, turn, _, _ in repaired_rows] == list(range(len(repaired_rows)))
    assert (
        tuple(row[2:] for row in repaired_rows)
        == plain.repair_with_dp([row[1:] for row in rows])[2]
    )
    assert re.fullmatch("s?(ua)+", "".join(role[0] for _, _, role, _ in repaired_rows))


def test_edits_record_action_per_row_and_aggregate_duplicates(spark):
    rows = [
        (1, 4, "assistant", "Hi."),
        *[(1, 5, "user", "So")] * 1000,
        (1, 6, "user", " "),
    ]
    edits_df = (
        plan_repairs(make_conversations_df(spark, rows), EditCosts(delete=5))
        .orderBy("step")
        .drop("conv_id", "step")
    )
    assert collect_rows(edits_df) == [
        (None, None, "", "Insert", 1, 2, None, 0, "user"),
        (4, "assistant", "Hi.", "Keep", 1, 0, None, 1, "assistant"),
        (5, "user", "So", "Keep", 1, 1, "truncated", 2, "user"),
        (5, "user", "So", "Delete", 999, 4995, "duplicate", None, None),
        (6, "user", " ", "Delete", 1, 5, "blank", None, None),
        (None, None, "", "Insert", 1, 2, None, 3, "assistant"),
    ]


def test_preserves_extra_columns_and_overwrites_edit_columns(spark):
    input_df = with_conflicting_columns(
        make_conversations_df(spark, plain.generate_conversation(1, 4, 0))
    )
    repaired_df = apply_repairs(
        plan_repairs(input_df.withColumn("COST", F.lit("high")))
    )
    assert repaired_df.columns == input_df.columns
    assert_conflicting_columns_preserved(repaired_df)


def test_empty_input_has_no_edits_but_reports_listed_conversations(spark):
    edits_df = plan_repairs(make_conversations_df(spark, []))
    assert edits_df.isEmpty()
    assert collect_rows(
        repair_report(edits_df, make_df(spark, [(3,), (3,)], "conv_id long"))
    ) == plain.build_repair_report([], [3])


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="insert"):
        EditCosts(insert=0)
