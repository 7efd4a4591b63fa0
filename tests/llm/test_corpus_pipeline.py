"""Tests that each pipeline stage removes only the test documents injected for it."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def article(seed, n_paragraphs=4):
    return "\n".join(prose(f"{seed}-{i}") for i in range(n_paragraphs))


def write_corpus(spark, folder, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, None, [None, "a", "a", "b"][(doc_id or 0) % 4], len(text or ""))
        for doc_id, text in texts
    ]
    docs = make_df(spark, rows, SCHEMA)
    with_conflicting_columns(docs).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


# Synthetic corpus. IDs below 100 are clean, and each subsequent range of 100 IDs targets one stage.
ITEM = prose("item", 25)
LONG = prose("long", 50_000)
CLEAN_DOCS = [
    *((n, article(n)) for n in range(60)),
    (60, article("shared", 20)),
    (61, LONG),
    (None, article("no id")),
]
LOW_QUALITY_DOCS = [(n, prose(n).upper().replace(" ", "!! ")) for n in range(100, 130)]
INJECTED_DOCS = [
    (200, article(7)),
    (201, f"{article(201, 24)}\n{article('shared', 20)}"),
    (300, f"{LONG} more"),
    (400, f"{article(400)} {ITEM} {prose(401)}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in CLEAN_DOCS[:-1] + LOW_QUALITY_DOCS
    ]
    texts = [
        *CLEAN_DOCS,
        CLEAN_DOCS[0],
        *LOW_QUALITY_DOCS,
        *INJECTED_DOCS,
        (500, None),
        (501, ""),
    ]
    folder = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), texts, labels, [(1, ITEM)]
    )
    corpus_pipeline.run(spark, folder, f"{folder}/out")
    return folder


def test_each_stage_removes_only_its_target_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected_removed_ids = [
        {doc_id for doc_id, _ in LOW_QUALITY_DOCS},
        {200},
        {300},
        {400},
    ]
    for (name, _), expected in zip(corpus_pipeline.STAGES, expected_removed_ids):
        output_df = spark.read.parquet(f"{folder}/out/{name}")
        assert output_df.dtypes == docs.dtypes
        removed_df = docs.select("doc_id").subtract(output_df.select("doc_id"))
        assert {row[0] for row in collect_rows(removed_df)} - {500, 501} == expected
        docs = output_df
    assert docs.count() == docs.select("doc_id").distinct().count()
    text, n_chars = docs.filter("doc_id = 201").select("text", "n_chars").first()
    assert (
        text.startswith(article(201, 24))
        and prose("shared-10") not in text
        and n_chars == len(text)
    )


def test_dedup_drops_at_least_two_thirds_of_near_duplicates_and_keeps_originals(spark):
    originals = [article(n, 12) for n in range(100)]
    near_duplicates = [
        f"{text[: 25 * n]}edited{text[25 * n :]}" for n, text in enumerate(originals)
    ]
    docs = make_df(
        spark,
        [
            (n, text, None, None, None)
            for n, text in enumerate(originals + near_duplicates)
        ],
        SCHEMA,
    )
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, None)
    assert_same_rows(
        docs.filter("doc_id < 100").select("doc_id", "text"), list(enumerate(originals))
    )
    assert docs.filter("doc_id >= 100").count() <= len(near_duplicates) / 3


def test_rerun_reuses_stage_outputs_and_returns_source_mix(spark, folder, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    mix = corpus_pipeline.run(spark, folder, f"{folder}/out")
    block_counts = dict(
        collect_rows(mix.select("source", "slot").distinct().groupBy("source").count())
    )
    assert block_counts["a"] == pytest.approx(
        sum(block_counts.values()) * 2**0.5 / (2 + 2**0.5), abs=1
    )
    assert_conflicting_columns_preserved(mix)


EDGE_CASE_ROWS = {
    "all null": (None, None, None, None, None),
    "empty": (1001, "", "en", None, 0),
    "no id": (None, article("first"), "en", None, 1),
    "repeated": (1002, article("first"), None, None, None),
    "repeated again": (1002, article("first"), None, None, None),
    "same id": (1002, article("second"), "en", None, 1),
    "long": (1003, LONG, "en", None, len(LONG)),
    "leak without id": (None, ITEM, "en", None, None),
}


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("quality_classifier", []),
        ("line_dedup", ["no id"]),
        ("simhash_near_dedup", ["all null", "no id", "repeated again"]),
        ("benchmark_decontamination", ["leak without id"]),
        ("source_mixing", []),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, folder, name, gone):
    docs = make_df(spark, list(EDGE_CASE_ROWS.values()), SCHEMA)
    result = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(docs), folder
    )
    assert_same_rows(
        result.select(docs.columns),
        [row for case, row in EDGE_CASE_ROWS.items() if case not in gone],
    )
    assert_conflicting_columns_preserved(result)


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
