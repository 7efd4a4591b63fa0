"""Repair conversations at minimum cost, so each is an optional system message followed by user/assistant pairs.

Blank and duplicate rows are always deleted, so the search covers only the remaining rows and shuffles
their roles, not their text. Rows are split into segments of bounded length. A conversation that fits in
one segment is solved directly. For a longer one, each segment is solved for every pair of entry and exit
states, the segments are searched recursively as if they were rows, and the selected routes are propagated
back to the rows. The result does not depend on the segment length.
"""

import json
from collections.abc import Callable
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from marketframe.functions.numbers import truncating_divide
from marketframe.llm.frames import materialize_as_parquet, quoted_columns_except
from marketframe.llm.repair_search import (
    END,
    EditCosts,
    Move,
    Route,
    find_best_routes,
    generate_row_moves,
)
from marketframe.llm.turns import WHITE_SPACE, message_key, with_positions

KEEP = "Keep"
REROLE = "Rerole"
DELETE = "Delete"
INSERT = "Insert"
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"

_TURN_COLUMNS = ("conv_id", "turn", "role", "text")
_EDIT_COLUMNS = ("step", "edit", "n_rows", "cost", "fault", "new_turn", "new_role")
_ROUTES_SCHEMA = """array<struct<entry: string, exit: string, cost: bigint, n_turns: bigint,
    moves: array<struct<audit: string, roles: string, new_turn: bigint>>>>"""
# A parent segment's audit string encodes each child route as one character, starting at this code point.
_FIRST_ROUTE_CODE = ord("A")


def plan_repairs(
    conversations: DataFrame, costs: EditCosts = EditCosts(), stretch: int = 64
) -> DataFrame:
    """Return one row per edit in the minimum-cost repair, given `conv_id`, `turn`, `role` and `text`.

    A repaired conversation is either empty or has role initials matching `s?(ua)+`. A row's `fault` is
    the first that applies: `blank`, `duplicate` (an earlier row has the same role and text) or `truncated`
    (it does not end in `.`, `!` or `?`). Blank and duplicate rows are always deleted. Cost ties are
    broken by the lexicographic order of the edits' initials.

    Adds the columns `edit` (Keep, Rerole, Delete or Insert), `cost`, `new_turn` and `new_role` (both null
    for deleted rows), and `step`, the sort key for edits within a conversation. Existing columns with
    these names are overwritten. An inserted row has empty text and nulls in all other input columns
    except `conv_id`. `stretch` is the segment length: the maximum number of rows or child segments per search.

    Null turns sort first, and ties on turn are broken by `message_key`. Null roles and texts are treated
    as empty, and rows with a null `conv_id` form one conversation. Texts are compared in full regardless
    of length. All extra copies of a row are deleted by a single edit, with their count in `n_rows`; other
    edits have an `n_rows` of 1. If copies differ in extra columns, the values from one copy are kept.
    Empty input produces no edits.
    """
    if stretch < 2:
        raise ValueError("a stretch must hold at least 2 rows")
    extra_columns = quoted_columns_except(conversations, _TURN_COLUMNS + _EDIT_COLUMNS)
    rows = conversations.select(
        F.struct("conv_id", "turn", message_key().alias("message")).alias("key"),
        F.struct("turn", "role", "text", *extra_columns).alias("row"),
        F.xxhash64(F.struct(*extra_columns).cast("string")).alias("precedence"),
    )
    fault = _detect_text_fault(F.col("row.text"))
    candidates = materialize_as_parquet(
        rows.select("key.*", fault.alias("fault"))
        .where(~F.col("fault").eqNullSafe(BLANK))
        .groupBy("conv_id", "message", "fault")
        .agg(F.when(F.count("turn") == F.count("*"), F.min("turn")).alias("turn"))
    )
    step_attrs = F.struct(
        F.substring("message.role", 1, 1), F.col("fault").isNotNull(), "is_last"
    )
    steps = with_positions(candidates).select(
        "conv_id",
        "place",
        F.struct("conv_id", "turn", "message").alias("key"),
        F.to_json(step_attrs).alias("facts"),
    )
    best_moves = _select_best_moves(
        steps, lambda attrs: generate_row_moves(*attrs.values(), costs), stretch
    )
    # Cast the join key to its stored type up front; an implicit cast in the join would shuffle the text again.
    join_key = F.col("key").cast(best_moves.schema["key"].dataType).alias("key")
    return (
        rows.groupBy(join_key)
        .agg(F.min_by("row", "precedence").alias("row"), F.count("*").alias("copies"))
        .join(best_moves, "key", "left")
        .withColumn("fault", fault)
        .transform(_expand_edits, costs)
    )


def apply_repairs(edits: DataFrame) -> DataFrame:
    """Apply the edits from `plan_repairs` and return the conversations with turns renumbered from 0."""
    remaining = edits.where(F.col("edit") != DELETE)
    return remaining.withColumns(
        {"turn": F.col("new_turn"), "role": F.col("new_role")}
    ).drop(*_EDIT_COLUMNS)


def _detect_text_fault(text: Column) -> Column:
    """Detect blank or truncated text, the faults that do not depend on other rows."""
    last_char = F.substring(
        F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE)), -1, 1
    )
    return F.when(last_char == "", BLANK).when(
        ~last_char.isin(".", "!", "?"), TRUNCATED
    )


def _select_best_moves(
    steps: DataFrame, generate_moves: Callable[..., list[Move]], stretch: int
) -> DataFrame:
    """Return each step's `key` with the `audit`, `roles` and first `new_turn` of its move on the best route."""
    members = F.sort_array(F.collect_list(F.struct("place", "facts", "key")))
    problem = F.concat_ws(
        "\n", (F.col("key.number") == 0).cast("string"), "members.facts"
    )
    segments = materialize_as_parquet(
        steps.groupBy(
            F.struct(
                "conv_id", truncating_divide("place", stretch).alias("number")
            ).alias("key")
        )
        .agg(members.alias("members"))
        .select(
            "key",
            F.col("members.key").alias("members"),
            _make_solver(generate_moves)(problem).alias("routes"),
        )
    )
    is_complete = (F.col("key.number") == 0) & (F.col("routes")[0]["exit"] == END)
    resolved = segments.where(is_complete).withColumns(
        {"route": F.lit(0), "new_turn": F.lit(0)}
    )
    if not (unresolved := segments.where(~is_complete)).isEmpty():
        summaries = F.to_json(
            F.transform("routes", lambda route: route.dropFields("moves"))
        )
        parent_steps = unresolved.select(
            "key.conv_id",
            F.col("key.number").alias("place"),
            "key",
            summaries.alias("facts"),
        )
        routed = unresolved.join(
            _select_best_moves(parent_steps, _routes_to_moves, stretch), "key"
        )
        resolved = resolved.union(
            routed.withColumn("route", F.ascii("audit") - _FIRST_ROUTE_CODE).select(
                resolved.columns
            )
        )
    moves = F.col("routes")[F.col("route")]["moves"].alias("move")
    return resolved.select(
        "new_turn", F.inline(F.arrays_zip(F.col("members").alias("key"), moves))
    ).select(
        "key",
        "move.audit",
        "move.roles",
        (F.col("new_turn") + F.col("move.new_turn")).alias("new_turn"),
    )


def _routes_to_moves(routes: list[dict]) -> list[Move]:
    """Convert a solved segment's routes to moves, with one-character codes that preserve the audit sort order."""
    return [
        Move(chr(code), **route) for code, route in enumerate(routes, _FIRST_ROUTE_CODE)
    ]


def _make_solver(
    generate_moves: Callable[..., list[Move]],
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that returns the best routes for each serialized search problem.

    A problem is encoded as JSON lines: whether the segment starts its conversation, then each step's attributes.
    Most conversations follow one of a few patterns, so problems are deduplicated within each batch.
    """
    routes_type = to_arrow_type(DataType.fromDDL(_ROUTES_SCHEMA))

    @F.arrow_udf(_ROUTES_SCHEMA)
    def solve(problems: pa.Array) -> pa.Array:
        parse_step = cache(lambda step_json: generate_moves(json.loads(step_json)))
        encoded = problems.dictionary_encode()
        solutions = []
        for problem in encoded.dictionary.to_pylist():
            is_first, *steps = problem.split("\n")
            solutions.append(
                [
                    _route_to_row(route)
                    for route in find_best_routes(
                        list(map(parse_step, steps)), is_first == "true"
                    )
                ]
            )
        return pa.array(solutions, routes_type).take(encoded.indices)

    return solve


def _route_to_row(route: Route) -> tuple:
    *new_turns, n_turns = accumulate((move.n_turns for move in route.moves), initial=0)
    moves = [
        (move.audit, move.roles, new_turn)
        for move, new_turn in zip(route.moves, new_turns, strict=True)
    ]
    return route.moves[0].entry, route.moves[-1].exit, route.cost, n_turns, moves


def _expand_edits(rows: DataFrame, costs: EditCosts) -> DataFrame:
    """Explode each distinct row into its move's edits (a delete if it has no move), plus one delete for any extra copies."""

    def lookup(mapping: dict[str, object], key: Column) -> Column:
        return F.try_element_at(
            F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry)),
            key,
        )

    edit_code = F.col("letter")
    edit_index = F.col("at")
    fault = F.col("fault")
    audit = F.coalesce("audit", F.lit("D"))
    edit_codes = F.concat(audit, F.when(F.col("copies") > 1, "D").otherwise(""))
    is_insert = edit_code == "I"
    is_extra_copy = edit_index == F.length(audit)
    is_retained = edit_code != "D"
    # Inserts that close the conversation after the last candidate sort after all rows, including deleted ones.
    is_closing = is_insert & (edit_index > 0)
    is_duplicate = ~fault.eqNullSafe(BLANK) & (is_extra_copy | F.col("audit").isNull())
    n_rows = F.when(is_extra_copy, F.col("copies") - 1).otherwise(1)
    unit_cost = lookup(
        {"K": 0, "R": costs.rerole, "D": costs.delete, "I": costs.insert}, edit_code
    )
    truncation_penalty = F.when(
        edit_code.isin("K", "R") & (fault == TRUNCATED), costs.truncated
    ).otherwise(0)
    new_role = lookup(
        {"u": "user", "a": "assistant"},
        F.col("roles").substr(F.col("made") + 1, F.lit(1)),
    )
    return (
        rows.select("*", F.posexplode(F.split(edit_codes, "")).alias("at", "letter"))
        .withColumn("made", edit_index - audit.startswith("D").cast("int"))
        .select(
            "key.conv_id",
            F.when(~is_insert, F.col("row")).alias("row"),
            F.struct(
                is_closing.alias("is_closing"), "key.turn", "key.message", edit_index
            ).alias("step"),
            lookup(
                {edit[0]: edit for edit in (KEEP, REROLE, DELETE, INSERT)}, edit_code
            ).alias("edit"),
            n_rows.alias("n_rows"),
            (n_rows * unit_cost + truncation_penalty).alias("cost"),
            F.when(is_insert, None)
            .when(is_duplicate, DUPLICATE)
            .otherwise(fault)
            .alias("fault"),
            F.when(is_retained, F.col("new_turn") + F.col("made")).alias("new_turn"),
            F.when(edit_code == "K", F.col("row.role"))
            .when(is_retained, new_role)
            .alias("new_role"),
        )
        .select("conv_id", "row.*", *_EDIT_COLUMNS)
        .withColumn(
            "text", F.when(F.col("edit") == INSERT, "").otherwise(F.col("text"))
        )
    )
