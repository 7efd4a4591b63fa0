"""Tests comparing SimHash fingerprints, the Gray-order index and connected components with brute force."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketframe.llm import queries
from marketframe.llm.components import connected_components
from marketframe.llm.gray_index import gray_rank, link_close_fingerprints
from marketframe.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_shuffle_bytes_per_task,
    collect_column,
    get_executed_plan_nodes,
    make_df,
    collect_rows,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(fingerprints, max_distance):
    fingerprints = np.array([fp % 2**64 for fp in fingerprints], np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ).tolist()


def test_query_matches_brute_force(spark, medium_data):
    ids, texts = zip(*read_table_rows(medium_data, "documents", "doc_id", "text"))
    fingerprints = [reference_fingerprint(text) for text in texts]
    roots = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in find_pairs_within_distance(fingerprints, 2)]
    )
    result_df = queries.simhash_groups(spark, medium_data).drop("component_size")
    assert_same_rows(
        result_df,
        [
            (doc_id, f"{fp:016x}", roots[doc_id])
            for doc_id, fp in zip(ids, fingerprints)
        ],
    )


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "One",
        "one  TWO",
        "ÉCOLE a b \x1c c d",
        "a b c d",
        "x " * 200_000,
    ]
    actual = collect_column(
        make_documents_df(spark, enumerate(texts)).withColumn(
            "f", simhash(F.col("text"))
        ),
        "f",
        "doc_id",
    )
    assert [fp % 2**64 for fp in actual] == [
        reference_fingerprint(text) for text in texts
    ]


def test_gray_rank_inverts_gray_code(spark):
    ranks_df = spark.range(200).select(F.xxhash64("id").alias("rank"))
    assert ranks_df.filter(
        gray_rank(F.expr("rank ^ (rank >>> 1)")) != F.col("rank")
    ).isEmpty()


@pytest.mark.parametrize(
    ("distance", "leaf_size", "is_large"),
    [(0, 50, False), (1, 8192, False), (2, 7, False), (2, 7, True), (5, 33, False)],
)
def test_index_yields_same_components_as_brute_force(
    spark, request, distance, leaf_size, is_large
):
    if is_large:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(distance)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(900):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        fingerprints.append(
            rng.choice([0, *fingerprints[-40:]]) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted({fp - 2**64 * (fp >> 63) for fp in fingerprints})
    fingerprints_df = make_df(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    edges = collect_rows(link_close_fingerprints(fingerprints_df, distance, leaf_size))
    expected = [
        (fingerprints[a], fingerprints[b])
        for a, b in find_pairs_within_distance(fingerprints, distance)
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected)


def test_connected_components_of_chain_star_and_cycle(spark, no_broadcasts):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, n) for n in range(1000, 3000)),
        (500, 501),
        (501, 502),
        (502, 500),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(make_df(spark, edges, "node long, parent long"))
    assert_same_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_handles_edge_case_rows(spark, no_broadcasts):
    long_text = prose("long", 100_000)
    rows = [
        (1, None),
        (2, ""),
        (None, " "),
        (4, long_text),
        (3, long_text + " more"),
        (None, prose(1)),
    ]
    rows += [(5, prose(2))] * 300 + [(5, prose(3))]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    expected = [
        (1, 1, 3),
        (2, 1, 3),
        (None, 1, 3),
        (4, 3, 2),
        (3, 3, 2),
        (None, None, 1),
    ]
    assert_same_rows(
        find_near_duplicate_groups(docs_df).drop("fingerprint"),
        [*expected, *[(5, 5, 300)] * 300, (5, 5, 1)],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [rows[n] for n in (0, 4, 5, 6, -1)]
    )
    assert_conflicting_columns_preserved(deduped_df)


@pytest.mark.parametrize("plan", ["many_partitions", "no_broadcasts"])
def test_shuffles_text_only_when_duplicates_cannot_be_broadcast(spark, request, plan):
    request.getfixturevalue(plan)
    originals = [(n, prose(n)) for n in range(50)]
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, [*originals, (None, prose(1)), *[(60, prose(2))] * 3])
    )
    assert any(get_shuffle_bytes_per_task(get_executed_plan_nodes(deduped_df))) == (
        plan == "no_broadcasts"
    )
    assert_same_rows(deduped_df, originals)


def test_handles_empty_input(spark):
    assert collect_rows(find_near_duplicate_groups(make_documents_df(spark, []))) == []
