"""Tests comparing pruned top-k inner product search with brute force."""

import math

import numpy as np
import pytest

from marketframe.llm import queries
from marketframe.llm.statements import NEAREST_VECTORS_SQL
from marketframe.llm.top_k import NormSortedShard, top_inner_products
from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    run_sql,
    arrow_to_tuples,
)


def make_embeddings_df(spark, rows, element_type="long"):
    return make_df(spark, list(rows), f"vec_id long, embedding array<{element_type}>")


def brute_force_top_k(matrix, query_ids, k, exclude_own=True):
    for query_id in query_ids:
        scores = (matrix @ matrix[query_id]).tolist()
        ranked = sorted(
            (-score, n)
            for n, score in enumerate(scores)
            if n != query_id or not exclude_own
        )
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        )


def test_query_matches_reference_sql(spark, medium_data):
    result_df = queries.nearest_vectors(spark, medium_data)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(
        result_df, arrow_to_tuples(run_sql(NEAREST_VECTORS_SQL, medium_data))
    )


@pytest.mark.parametrize("shard_size", [3, 64])
def test_handles_ties_and_duplicate_vectors_across_shards_and_blocks(
    spark, no_broadcasts, shard_size
):
    rng = np.random.default_rng(3)
    matrix = rng.integers(-2, 3, (300, 6)) * rng.integers(0, 6, (300, 1))
    matrix[::3] = [4, -4, 0, 8, 4, 0]
    vectors_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 7 = 0"),
        vectors_df,
        5,
        block_size=16,
        shard_size=shard_size,
    )
    assert_same_rows(result_df, list(brute_force_top_k(matrix, range(0, 300, 7), 5)))


def test_float_vectors_with_self_matches_allowed(spark):
    matrix = np.random.default_rng(4).normal(size=(200, 5))
    vectors_df = make_embeddings_df(spark, enumerate(matrix.tolist()), "double")
    result_df = top_inner_products(
        vectors_df.filter("vec_id < 9"), vectors_df, 3, exclude_own=False, shard_size=50
    )
    assert_same_rows(
        result_df, list(brute_force_top_k(matrix, range(9), 3, exclude_own=False))
    )


@pytest.mark.parametrize("spread_of_lengths", [0, 1])
def test_bounds_prune_most_inner_products(spread_of_lengths):
    rng = np.random.default_rng(5)
    matrix = (
        rng.normal(size=(20_000, 32))
        * 0.8 ** np.arange(32)
        @ np.linalg.qr(rng.normal(size=(32, 32)))[0]
    )
    matrix *= rng.lognormal(0, spread_of_lengths, (20_000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    shard = NormSortedShard(np.arange(20_000), matrix)
    _, ids, _ = shard.search(matrix[:20], np.full(20, -math.inf), 10)
    assert ids.tolist() == [
        row[2] for row in brute_force_top_k(matrix, range(20), 10, exclude_own=False)
    ]
    assert shard.scored < 0.05 * 20 * 20_000
    assert (
        shard.multiplications < (0.03 if spread_of_lengths else 0.33) * 20 * matrix.size
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [2**40, 1]),
        (1, None),
        (2, [1, None]),
        (None, [9, 9]),
        (3, []),
        (4, [-1]),
        (4, [-1]),
        (4, [5]),
    ]
    rows += [(5, [2**22, 1, 7]), (6, [2**22, 0]), (7, [2**40, 0])]
    vectors_df = with_conflicting_columns(make_embeddings_df(spark, rows))
    expected = [
        (0, 1, 7, 2**63 - 1),
        (0, 2, 5, 2**62 + 1),
        (0, 3, 6, 2**62),
        (0, 4, 4, 5 * 2**40),
        (0, 5, 3, 0),
    ]
    expected += [(0, 6, 4, -(2**40)), (0, 7, 4, -(2**40))]
    assert_same_rows(
        top_inner_products(vectors_df.filter("vec_id < 3"), vectors_df), expected
    )


def test_rows_with_duplicate_ids_are_queried_and_matched_independently(spark):
    vectors_df = make_embeddings_df(
        spark, [(0, [3]), (0, [3]), (0, [-2]), (1, [1]), (1, [64])]
    )
    duplicate_query_matches = [(0, 1, 1, 192), (0, 2, 0, 9), (0, 3, 1, 3)]
    expected = [
        *duplicate_query_matches,
        *duplicate_query_matches,
        (0, 1, 1, -2),
        (0, 2, 0, -6),
        (0, 3, 0, -6),
    ]
    assert_same_rows(
        top_inner_products(
            vectors_df.filter("vec_id = 0"), vectors_df, 3, shard_size=2
        ),
        expected,
    )


def test_quantization_rounds_down_and_skips_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [-0.001, 1.0]),
        (1, [1.0, 0.02]),
        (2, [math.nan, 1.0]),
        (20, [math.inf, 1.0]),
        (40, [None, 1.0]),
    ]
    make_embeddings_df(spark, rows, "float").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert collect_rows(queries.nearest_vectors(spark, str(tmp_path))) == [
        (0, 1, 1, -1 * 64 + 64 * 1)
    ]


def test_handles_empty_inputs(spark):
    vectors_df = make_embeddings_df(spark, [(1, [1])])
    empty_df = make_embeddings_df(spark, [])
    assert (
        collect_rows(top_inner_products(vectors_df, empty_df))
        == collect_rows(top_inner_products(empty_df, vectors_df))
        == []
    )
