"""Tests comparing suffix arrays with naive sorting, and substring deduplication with a sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from marketframe.llm import queries
from marketframe.llm.anchor_homes import plan_shuffle_stages
from marketframe.llm.anchors import find_candidate_fragments
from marketframe.llm.substring_dedup import remove_repeated_substrings
from marketframe.llm.suffix_array import build_suffix_arrays
from tests.llm.support import (
    make_documents_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan_nodes, collect_rows


@settings(max_examples=300)
@given(
    st.lists(
        st.binary(max_size=20) | st.text("ab", max_size=60).map(str.encode),
        min_size=1,
        max_size=6,
    )
)
@example(
    [
        b"graindraining",
        b"",
        b"a" * 300,
        b"aab" * 50 + b"ab" * 40,
        bytes(range(256)),
        b"\0\0\xff\0",
    ]
)
def test_suffix_arrays_list_suffixes_in_order(texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + start
            for _, start in sorted((text[i:], i) for i in range(len(text)))
        ]
        offset += len(text)
    data = np.frombuffer(b"".join(texts), np.uint8)
    assert (
        build_suffix_arrays(data, np.array([len(text) for text in texts])).tolist()
        == expected
    )


def reference_dedup(rows, length=50):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    for doc_id, text in rows:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"x" * length
        deduped_text = b"".join(
            text[slice(*match.span())] for match in re.finditer(b"\0+", removal_mask)
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], deduped_text


def collect_dedup_rows(df):
    return [
        (doc_id, size, [tuple(s.values()) for s in spans], text)
        for doc_id, size, spans, text in collect_rows(df)
    ]


def test_query_matches_sliding_window_reference(spark, medium_data):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in reference_dedup(
            read_table_rows(medium_data, "documents", "doc_id", "text")
        )
    ]
    assert_same_rows(queries.substring_dedup(spark, medium_data), expected)


def test_plan_scans_text_once_and_sorts_suffixes_once(spark, small_data):
    node_names = [
        node.nodeName()
        for node in get_executed_plan_nodes(queries.substring_dedup(spark, small_data))
    ]
    assert (
        sum(name.startswith("Scan") for name in node_names)
        == node_names.count("MapInArrow")
        == 1
    )


def test_dedup_matches_hand_computed_example(spark):
    rows = [
        (1, "abcdefgh 12345678"),
        (2, "12345678abcdefgh!abcdefg"),
        (3, "678abcde"),
        (4, "abcd"),
        (5, "efgh"),
    ]
    expected = [
        (1, 17, [], b"abcdefgh 12345678"),
        (2, 24, [(0, 16)], b"!abcdefg"),
        (3, 8, [(0, 8)], b""),
        (4, 4, [], b"abcd"),
        (5, 4, [], b"efgh"),
    ]
    assert_same_rows(
        collect_dedup_rows(
            remove_repeated_substrings(make_documents_df(spark, rows), length=8)
        ),
        expected,
    )


@pytest.mark.parametrize("length", [9, 17, 22])
def test_removes_overlapping_repeats_with_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (rng.randint(-200, 200), "".join(rng.choices("aé", k=rng.randint(0, 150))))
        for _ in range(300)
    ]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, rows), length, block_bytes=1000
    )
    assert_same_rows(collect_dedup_rows(result_df), list(reference_dedup(rows, length)))


def test_dedup_is_exact_when_frequent_passage_causes_skew(spark, many_partitions):
    passage = prose("passage", 30)
    rows = [
        (n * 7919 % 5003, f"{prose(n, 2)} {passage} {prose(-n, 2)} {passage * (n % 2)}")
        for n in range(5003)
    ]
    assert_same_rows(
        collect_dedup_rows(remove_repeated_substrings(make_documents_df(spark, rows))),
        list(reference_dedup(rows)),
    )


def test_multi_stage_anchor_shuffle_matches_reference(spark):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("aé", k=rng.randint(0, 150)))) for n in range(300)]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, rows), 22, block_bytes=1500, fan_out_bits=2
    )
    assert_same_rows(collect_dedup_rows(result_df), list(reference_dedup(rows, 22)))


@pytest.mark.parametrize("n_blocks", [1, 250, 15_000, 500_000, 50_000_000])
def test_anchor_shuffle_rows_per_block_are_bounded_at_any_scale(n_blocks):
    stage = plan_shuffle_stages(n_blocks, 12)[0]
    anchors = np.unique(
        np.random.default_rng(2).integers(2**stage.anchor_bits, size=120_000)
    )
    locations = np.full(len(anchors), n_blocks - 1 << 16 | 7)
    report = stage.report(n_blocks - 1, anchors, locations, np.ones_like(anchors))
    assert report.num_rows <= 1024
    assert np.array_equal(stage.read_reports(report)[1:3], [anchors, locations])


def test_long_repetitive_text_is_salted_across_many_tasks(spark):
    blocks_df = make_documents_df(
        spark, [(1, "ab" * 40), (2, "ba" * 200_000)]
    ).selectExpr("doc_id", "binary(text)", "0L AS block")
    fragments_df = find_candidate_fragments(blocks_df, 50, n_blocks=1, fan_out_bits=12)
    assert fragments_df.filter("is_split").select("salt").distinct().count() > 40


def test_handles_edge_case_rows(spark):
    text, long_text = prose(1), prose("long", 60_000)
    rows = [
        (1, None),
        (2, ""),
        (None, text),
        (None, None),
        (5, text),
        (5, text),
        (5, text[9:]),
        (6, text),
        (6, text),
    ]
    rows += [
        (7, "ab" * 100_000),
        (8, "ba" * 100_000),
        (9, long_text),
        (10, long_text[::-1] + long_text[1000:]),
        (11, "é" * 25),
    ]
    result_df = remove_repeated_substrings(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(collect_dedup_rows(result_df), list(reference_dedup(rows)))
    assert collect_rows(remove_repeated_substrings(make_documents_df(spark, []))) == []
