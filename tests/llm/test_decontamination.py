"""Tests for benchmark decontamination, using a brute-force sliding window search as the reference."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketframe.llm import queries
from marketframe.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    mark_contaminated,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows


def make_benchmark_df(spark, rows):
    return make_df(spark, list(rows), "item_id long, text string")


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def make_shingles(words, width):
    return list(zip(*(words[offset:] for offset in range(width))))


def count_covered_words(words, other_words, width):
    other_shingles = set(make_shingles(other_words, width))
    return len(
        {
            start + i
            for start, shingle in enumerate(make_shingles(words, width))
            if shingle in other_shingles
            for i in range(width)
        }
    )


def fingerprint_bits(words):
    hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]
    return 2 * np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).reshape(
        -1, 64
    ).sum(axis=0) > len(hashes)


def brute_force_window_search(docs, items, rule):
    for doc_id, text in docs:
        words = tokenize_words(text)
        for item_id, item_text in items:
            item_words = tokenize_words(item_text)
            matches = []
            width = min(rule.shingle_words, len(item_words))
            for start in range(max(1, len(words) - len(item_words) + 1)):
                window = words[start : start + len(item_words)]
                similarity = min(
                    count_covered_words(window, item_words, width),
                    count_covered_words(item_words, window, width),
                ) / len(item_words)
                if similarity >= rule.min_similarity:
                    distance = int(
                        (fingerprint_bits(window) != fingerprint_bits(item_words)).sum()
                    )
                    matches += [(doc_id, item_id, similarity, distance, start)] * (
                        distance <= rule.radius
                    )
            if matches:
                yield max(matches, key=lambda match: match[2])


@pytest.mark.parametrize(
    "rule",
    [
        MatchRule(),
        MatchRule(
            shingle_words=2,
            min_similarity=0.6,
            radius=11,
            blocks=4,
            max_broadcast_rows=0,
        ),
    ],
)
def test_near_duplicate_matches_agree_with_brute_force_search(
    spark, no_broadcasts, rule
):
    rng = random.Random(5)
    items = [
        (n, prose(f"item {n}", size))
        for n, size in enumerate([5, 13, 13, 30, 49, 60, 90])
    ]
    items += [
        (7, "yes no maybe " * 9 + "never"),
        (8, "solitary"),
        (9, "just three words"),
    ]
    docs = []
    for doc_id in range(120):
        words = rng.choice(items)[1].split()
        for _ in range(doc_id % 3):
            pos = rng.choice([0, 1, len(words) - 1, rng.randrange(len(words))])
            words[pos : pos + rng.randint(0, 1)] = ["edited"] * rng.randint(0, 1)
        docs.append(
            (
                doc_id,
                " ".join(
                    [
                        prose(doc_id, doc_id % 7),
                        *words,
                        prose(-doc_id - 0.5, doc_id % 5),
                    ]
                ),
            )
        )
    expected = list(brute_force_window_search(docs, items, rule))
    assert 10 < sum(match[2] < 1 for match in expected) < len(expected) < len(docs)
    marked_df = mark_contaminated(
        make_documents_df(spark, docs), make_benchmark_df(spark, items), rule
    )
    assert_same_rows(marked_df.select("doc_id", F.inline("matches")), expected)


def test_detects_long_items_with_one_interior_word_replaced(spark):
    items = [(n, prose(f"item {n}", 49)) for n in range(20)]
    texts = [
        " ".join([*words[:pos], "edited", *words[pos + 1 :]])
        for words in (item.split() for _, item in items)
        for pos in range(4, 44)
    ]
    undetected_df = drop_contaminated(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    assert undetected_df.count() <= 0.005 * len(texts)


def test_document_shorter_than_item_is_scored_as_single_window(spark):
    words = prose("item", 104).split()
    texts = [words[:-1], words[20:], words[21:], words[:50] + words[51:], words[:4]]
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    marked_df = mark_contaminated(
        docs, make_benchmark_df(spark, [(1, " ".join(words))])
    )
    matches_df = marked_df.select("doc_id", F.inline("matches")).select(
        "doc_id", "similarity", "first_word"
    )
    assert_same_rows(
        matches_df, [(0, 103 / 104, 0), (1, 84 / 104, 0), (3, 103 / 104, 0)]
    )


def test_benchmark_leaks_query_finds_all_exact_matches_without_false_positives(
    spark, medium_data
):
    texts = dict(read_table_rows(medium_data, "documents", "doc_id", "text"))
    items = dict(read_table_rows(medium_data, "benchmark", "item_id", "text"))
    rows = collect_rows(queries.benchmark_leaks(spark, medium_data))
    assert len(rows) == len(texts) and sum(row[1] for row in rows) > 10
    for doc_id, contaminated, item_ids, similarity in rows:
        assert contaminated == bool(item_ids) == (similarity >= 0.8)
        assert set(item_ids) >= {
            item_id for item_id, item in items.items() if item in texts[doc_id]
        }
        for item_id in item_ids:
            item_shingles = set(make_shingles(tokenize_words(items[item_id]), 5))
            assert len(
                item_shingles & set(make_shingles(tokenize_words(texts[doc_id]), 5))
            ) >= 0.8 * len(item_shingles)


def test_detects_benchmark_items_with_middle_word_replaced(spark, medium_data):
    items = read_table_rows(medium_data, "benchmark", "item_id", "text")
    texts = [
        " ".join(
            [
                prose(n),
                *words[: len(words) // 2],
                "edited",
                *words[len(words) // 2 + 1 :],
                prose(-n),
            ]
        )
        for n, words in enumerate(item.split() for _, item in items)
    ]
    assert drop_contaminated(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
    ).count() <= 0.02 * len(items)


def test_detects_short_items_and_items_without_spaces(spark):
    # Synthetic questions.
    items = [
        (1, "Who wrote Hamlet originally?"),
        (2, "小明有三个苹果，吃了一个，还剩几个？"),
        (3, "Photosynthesis"),
    ]
    texts = [
        items[0][1],
        "Ask who wrote Hamlet, originally.",
        "Who wrote Hamlet?",
        "请问小明有三个苹果，拿了一个，还剩几个呢",
    ]
    docs = make_documents_df(
        spark, enumerate([*texts, "On PHOTOSYNTHESIS.", "小明有三个朋友"])
    )
    matches_df = mark_contaminated(docs, make_benchmark_df(spark, items)).select(
        "doc_id", F.explode("matches.item_id")
    )
    assert_same_rows(matches_df, [(0, 1), (1, 1), (3, 2), (4, 3)])


def test_handles_edge_case_rows(spark):
    item = prose("item", 20)
    other_item = prose("other", 20)
    items = make_benchmark_df(
        spark,
        [
            (2, item),
            (1, item.upper()),
            (3, None),
            (4, ""),
            (5, "too short"),
            (None, other_item),
        ],
    )
    clean_rows = [(1, None), (2, ""), (3, "too"), (None, prose(1)), (6, prose(2))]
    contaminated_rows = [
        (None, item),
        (5, item.replace(" ", ",\n")),
        (6, other_item),
        (6, other_item),
        (8, "too short"),
    ]
    long_row = (7, " ".join([prose("long", 200_000), item, item]))
    docs = with_conflicting_columns(
        make_documents_df(spark, [*clean_rows, *contaminated_rows, long_row])
    )
    matches_df = (
        mark_contaminated(docs, items)
        .select("doc_id", F.inline("matches"))
        .drop("similarity", "distance")
    )
    assert_same_rows(
        matches_df,
        [
            (None, 1, 0),
            (5, 1, 0),
            (6, None, 0),
            (6, None, 0),
            (7, 1, 200_000),
            (8, 5, 0),
        ],
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)
    assert_conflicting_columns_preserved(clean_df)


def test_handles_empty_tables(spark):
    assert (
        collect_rows(
            mark_contaminated(
                make_documents_df(spark, []), make_benchmark_df(spark, [(1, prose(1))])
            )
        )
        == []
    )
    assert collect_rows(
        mark_contaminated(
            make_documents_df(spark, [(1, "a")]), make_benchmark_df(spark, [])
        )
    ) == [(1, "a", False, [])]
