"""Tests that source mixing maintains the target weights in every prefix of the output."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketframe.llm import queries
from marketframe.llm.mixing import (
    mix_sources,
    schedule_period,
    quantize_weights,
    compute_temperature_weights,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows

SCHEMA = "doc_id long, text string, source string"


def make_corpus_df(spark, **counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return make_df(
        spark,
        [(n, "x" * (n % 9 + 1), source) for n, source in enumerate(sources)],
        SCHEMA,
    )


def max_weight_deviation(sources_by_slot, weights):
    block_counts = Counter()
    max_deviation = 0
    total_weight = sum(weights.values())
    for n_slots, source in enumerate(sources_by_slot, 1):
        block_counts[source] += 1
        max_deviation = max(
            max_deviation,
            *(
                abs(block_counts[name] - Fraction(n_slots * w, total_weight))
                for name, w in weights.items()
            ),
        )
    return max_deviation


@settings(max_examples=100)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_schedule_period_deviates_by_less_than_one_block(weights):
    slots, sources = zip(
        *sorted(
            (slot, source)
            for source, source_slots in enumerate(schedule_period(weights))
            for slot in source_slots
        )
    )
    assert slots == tuple(range(sum(weights)))
    assert max_weight_deviation(sources, dict(enumerate(weights))) < 1


def test_schedule_matches_hand_computed_example(spark):
    mix = mix_sources(
        make_corpus_df(spark, a=6, b=2, c=2),
        {"a": 0.5, "b": 0.3, "c": 0.2},
        block_size=1,
    )
    rows = collect_rows(mix.select("source", "release", "deadline", "epoch"))
    assert "".join(row[0] for row in rows) == "abacababac"
    assert [row[1:] for row in rows if row[0] == "b"] == [
        (0, 4, 0),
        (3, 7, 0),
        (6, 10, 1),
    ]


def test_source_mix_query_maintains_temperature_weights_in_every_prefix(
    spark, medium_data
):
    docs = queries.read_table(spark, medium_data, "documents")
    rows = collect_rows(
        queries.source_mix(spark, medium_data).select(
            "slot", "source", "release", "deadline"
        )
    )
    assert [row[0] for row in rows] == [n // 8 for n in range(len(rows))]
    assert 0 <= len(rows) - docs.count() < 8
    assert all(release <= slot < deadline for slot, _, release, deadline in rows)
    assert (
        max_weight_deviation(
            [row[1] for row in rows[::8]], compute_temperature_weights(docs)
        )
        < 1
    )


def test_mix_matches_reference_scheduler_row_by_row(spark):
    sizes = {"a": 40, "b": 7, "c": 101, "d": 3}
    weights = {"a": 7, "b": 5, "c": 11, "d": 5}
    mix = mix_sources(make_corpus_df(spark, **sizes), weights, block_size=3, slots=90)
    rows = collect_rows(
        mix.select(
            "slot", "source", "source_block", "release", "deadline", "epoch", "doc_id"
        )
    )
    shuffled_ids = {
        source: [row[-1] for row in rows if row[1] == source][:size]
        for source, size in sizes.items()
    }
    assert sorted(sum(shuffled_ids.values(), [])) == list(range(sum(sizes.values())))

    block_counts, expected = Counter(), []
    for slot in range(90):
        strides = {
            source: Fraction(sum(weights.values()), weight)
            for source, weight in weights.items()
        }
        next_blocks = [
            (
                math.ceil((block_counts[s] + 1) * strides[s]),
                s,
                math.floor(block_counts[s] * strides[s]),
            )
            for s in weights
        ]
        deadline, source, release = min(
            block for block in next_blocks if block[2] <= slot
        )
        for epoch, offset in (
            divmod(3 * block_counts[source] + n, sizes[source]) for n in range(3)
        ):
            expected.append(
                (
                    slot,
                    source,
                    block_counts[source],
                    release,
                    deadline,
                    epoch,
                    shuffled_ids[source][offset],
                )
            )
        block_counts[source] += 1
    assert rows == expected


def test_quantization_preserves_large_source_share_with_many_small_sources():
    small_sources = dict.fromkeys(map(str, range(50_000)), 1)
    weights = quantize_weights({"large": 1_000_000, **small_sources})
    assert weights["large"] / sum(weights.values()) == pytest.approx(
        1_000_000 / 1_050_000, abs=0.002
    )
    with pytest.raises(ValueError, match="group the small sources"):
        quantize_weights({"large": 10**9, **small_sources})


def test_mix_of_skewed_sources_is_independent_of_partitioning(spark, many_partitions):
    docs = make_corpus_df(spark, hot=9000, rare=30)
    weights = {"hot": 299, "rare": 2}
    rows = collect_rows(
        mix_sources(docs, weights, block_size=3).select("doc_id", "source", "epoch")
    )
    assert rows == collect_rows(
        mix_sources(docs.repartition(7), weights, 3).select("doc_id", "source", "epoch")
    )
    assert len(set(rows)) == len(rows)
    assert Counter(row[1:] for row in rows) == {
        ("hot", 0): 8970,
        ("rare", 0): 30,
        ("rare", 1): 30,
    }


def test_blocks_can_be_measured_in_characters(spark):
    mix = mix_sources(
        make_corpus_df(spark, a=50, b=900),
        {"a": 1, "b": 3},
        40,
        size=F.length("text"),
        slots=100,
    )
    char_counts = dict(collect_rows(mix.groupBy("source").agg(F.sum(F.length("text")))))
    assert 0 <= char_counts["a"] - 1000 < 9 and 0 <= char_counts["b"] - 3000 < 9


def test_handles_edge_case_rows(spark):
    expected = [
        (None, None, None),
        (1, "", None),
        (2, "x" * 3_000_000, "a"),
        (3, "same", "a"),
        (3, "same", "a"),
    ]
    docs = make_df(
        spark, [*expected, (4, "x", "unweighted"), (5, "x", "zero")], SCHEMA
    ).withColumn("Slot", F.lit("old"))
    mix = mix_sources(
        with_conflicting_columns(docs),
        {None: 2, "a": 3, "zero": 0, "absent": 9},
        1,
        slots=5,
    )
    assert_same_rows(mix.select("doc_id", "text", "source"), expected)
    assert collect_rows(mix.select("slot")) == [(n,) for n in range(5)]
    assert_conflicting_columns_preserved(mix)
    assert compute_temperature_weights(docs, exponent=1) == {
        None: 2857,
        "a": 4286,
        "unweighted": 1429,
        "zero": 1429,
    }
    assert (
        collect_rows(mix_sources(docs.limit(0), {"a": 1}))
        == collect_rows(mix_sources(docs, {}))
        == []
    )


@pytest.mark.parametrize(
    "weights", [{"a": -1, "b": 2}, {"a": 1, "b": 2**0.5}, {"a": 1, "b": 1e-12}]
)
def test_rejects_unschedulable_weights(spark, weights):
    with pytest.raises(ValueError):
        mix_sources(make_corpus_df(spark, a=1, b=1), weights)
