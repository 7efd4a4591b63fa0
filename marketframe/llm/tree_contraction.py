"""Sum values over every subtree of a forest by parallel tree contraction (Miller and Reif, 1985).

Each round rakes all leaves into their parents, then compresses chains by splicing out nodes that
have one remaining child, so a chain of n nodes takes about log2(n) rounds. The expansion phase then
replays the rounds in reverse: a raked node already has its final total, and a spliced node adds its
child's total to its own partial sum.

Child values reach a parent only through an aggregation, and a parent is joined to at most one child.
No join therefore has a hot key, even if most nodes share the same parent.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.frames import materialize_as_parquet

RAKED = "raked"
SPLICED = "spliced"
STAYS = "stays"


def compute_subtree_totals(forest: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return each `node` with `value_cols` summed over the node and all its descendants.

    `forest` has one row per `node`, a struct with a `depth` field. `parent` has the same type and is
    null for a root, and `n_children` is the number of direct children. Values must not be null.
    """
    last, *earlier = reversed(contract_forest(forest, value_cols))
    return reduce(
        lambda acc, df: _expand_totals(acc, df, value_cols),
        earlier,
        last.select("node", *value_cols),
    )


def contract_forest(forest: DataFrame, value_cols: Sequence[str]) -> list[DataFrame]:
    """Return each round's input nodes, labeled with their `fate`. Only roots remain after the last round."""
    rounds = []
    remaining = forest.select("node", "parent", "n_children", *value_cols)
    while True:
        rounds.append(
            materialize_as_parquet(
                _rake_and_compress(remaining, value_cols, len(rounds))
            )
        )
        if rounds[-1].filter(F.col("n_children") > 0).isEmpty():
            return rounds
        remaining = _get_remaining_forest(rounds[-1], value_cols)


def _rake_and_compress(
    forest: DataFrame, value_cols: Sequence[str], seed: int
) -> DataFrame:
    is_leaf = F.col("n_children") == 0
    child_stats = (
        forest.groupBy("parent")
        .agg(
            F.count_if(~is_leaf).alias("n_left"),
            F.max(F.when(~is_leaf, F.col("node"))).alias("child"),
            F.struct(
                *(
                    F.sum(F.when(is_leaf, F.col(name))).alias(name)
                    for name in value_cols
                )
            ).alias("raked"),
        )
        .withColumnRenamed("parent", "node")
    )
    # Adjacent nodes cannot both be strict local minima, so they are never spliced in the same round.
    is_local_min = _contraction_priority("node", seed) < F.least(
        _contraction_priority("parent", seed), _contraction_priority("child", seed)
    )
    is_spliced = (F.col("n_left") == 1) & F.col("parent").isNotNull() & is_local_min
    return forest.join(child_stats, "node", "left").select(
        "node",
        "parent",
        F.when(is_spliced, F.col("child")).alias("child"),
        F.when(is_leaf, RAKED).when(is_spliced, SPLICED).otherwise(STAYS).alias("fate"),
        F.zeroifnull("n_left").alias("n_children"),
        *(
            (F.col(name) + F.zeroifnull(f"raked.{name}")).alias(name)
            for name in value_cols
        ),
    )


def _contraction_priority(node_col: str, seed: int) -> Column:
    """Return a node's priority: the number of trailing zero bits in its depth, with a hash as tiebreaker.

    In every round, every other node of an unbroken chain has a lower priority than both its neighbors.
    """
    depth = F.col(node_col)["depth"]
    trailing_zeros = F.bit_count((depth - 1).bitwiseAND(F.bitwise_not(depth)))
    return F.struct(
        trailing_zeros.alias("zeros"), F.xxhash64(depth, F.lit(seed)).alias("lot")
    )


def _get_remaining_forest(round_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return the forest after a round, merging each spliced node into its parent and reparenting its child."""
    spliced = round_df.filter(F.col("fate") == SPLICED)
    return (
        round_df.filter(F.col("fate") == STAYS)
        .unionByName(
            spliced.select(F.col("parent").alias("node"), *value_cols),
            allowMissingColumns=True,
        )
        .unionByName(
            spliced.selectExpr("child AS node", "parent AS adoptive"),
            allowMissingColumns=True,
        )
        .groupBy("node")
        .agg(
            F.coalesce(F.max("adoptive"), F.max("parent")).alias("parent"),
            *(F.sum(name).alias(name) for name in ("n_children", *value_cols)),
        )
    )


def _expand_totals(
    totals: DataFrame, round_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Compute the totals of all of a round's input nodes from those of the nodes remaining after it."""
    spliced = round_df.filter(F.col("fate") == SPLICED).select(
        F.col("child").alias("node"), F.struct("node", *value_cols).alias("above")
    )
    restored = F.struct(
        "above.node",
        *((F.col(f"above.{name}") + F.col(name)).alias(name) for name in value_cols),
    )
    # Reference `totals` once rather than once per row type, so the plan grows linearly with the rounds.
    row_pair = F.array(F.struct("node", *value_cols), restored)
    expanded = (
        totals.join(spliced, "node", "left")
        .select(F.inline(row_pair))
        .filter(F.col("node").isNotNull())
    )
    return expanded.union(
        round_df.filter(F.col("fate") == RAKED).select("node", *value_cols)
    )
