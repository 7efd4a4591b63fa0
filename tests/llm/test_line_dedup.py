"""Tests for content-defined line chunking and chunk deduplication."""

import pytest
import xxhash
from pyspark.sql import functions as F

from marketframe.llm import queries
from marketframe.llm.line_dedup import line_chunks, remove_repeated_chunks
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_column, collect_rows


def make_lines(seed, count):
    return "\n".join(prose(f"{seed}-{i}", 6) for i in range(count))


def reference_chunks(text):
    paragraphs = []
    for line in text.split("\n"):
        if paragraphs and not line.encode().strip():
            paragraphs[-1] += "\n" + line
        else:
            paragraphs.append(line)
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in paragraphs]
    rolling_hashes = [
        curr ^ (prev << 1 | prev >> 63) % 2**64 ^ 2**63
        for prev, curr in zip([0, *hashes], hashes)
    ]
    split_points = [
        i
        for i in range(2, len(rolling_hashes) - 1)
        if rolling_hashes[i - 1] < min(rolling_hashes[i - 2], rolling_hashes[i])
    ]
    boundaries = (
        [0, *split_points, len(rolling_hashes)] if len(rolling_hashes) > 1 else []
    )
    return [
        "\n".join(paragraphs[start:stop])
        for start, stop in zip(boundaries, boundaries[1:])
    ]


def reference_dedup(rows):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        chunks = reference_chunks(text)
        new_chunks = [
            chunk for chunk in chunks if chunk not in seen and not seen.add(chunk)
        ]
        result.append(
            (
                doc_id,
                "\n".join(new_chunks) if chunks else text,
                len(chunks) - len(new_chunks),
            )
        )
    return result


def test_line_dedup_query_matches_reference(spark, medium_data):
    expected = reference_dedup(
        read_table_rows(medium_data, "documents", "doc_id", "text")
    )
    assert sum(n_removed for *_, n_removed in expected) > 100
    assert_same_rows(queries.line_dedup(spark, medium_data), expected)


@pytest.mark.parametrize(("min_lines", "window"), [(2, 2), (4, 3), (3, 1)])
def test_chunk_boundaries_are_shift_resistant(spark, min_lines, window):
    texts = [
        f"{make_lines(shift, shift)}\n{make_lines('shared', 90)}\n{make_lines(-shift, 2)}"
        for shift in range(1, 6)
    ]
    chunked = make_documents_df(spark, enumerate(texts)).withColumn(
        "chunks", line_chunks(F.col("text"), min_lines, window)
    )
    chunks_by_doc = collect_column(chunked, "chunks", "doc_id")
    assert ["\n".join(chunks) for chunks in chunks_by_doc] == texts
    assert (
        min(chunk.count("\n") + 1 for chunks in chunks_by_doc for chunk in chunks)
        >= min_lines
    )
    assert (
        sum(
            chunk.count("\n") + 1
            for chunk in set.intersection(*map(set, chunks_by_doc))
        )
        > 60
    )


def test_keeps_single_duplicate_line_even_between_blank_lines(spark):
    rows = [
        (n, f"{make_lines(n, 3)}\n\nAll rights reserved.\n \n{make_lines(-n, 3)}\n")
        for n in range(1, 30)
    ]
    assert_same_rows(
        remove_repeated_chunks(make_documents_df(spark, rows)),
        [(*row, 0) for row in rows],
    )


def test_hash_ties_keep_consecutive_identical_lines_in_one_chunk(spark):
    repeated_lines = "\n".join(["buy now"] * 1000)
    result = remove_repeated_chunks(
        make_documents_df(
            spark, [(1, repeated_lines), (2, repeated_lines), (3, repeated_lines[8:])]
        )
    )
    assert_same_rows(
        result, [(1, repeated_lines, 0), (2, "", 1), (3, repeated_lines[8:], 0)]
    )


def test_keeps_distinct_chunks_on_hash_collision(spark, monkeypatch):
    real_hash = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda value: F.lit(0) if str(value) == "chunk" else real_hash(value),
    )
    result = remove_repeated_chunks(
        make_documents_df(spark, [(1, "a\nb"), (2, "c\nd"), (3, "c\nd")])
    )
    assert_same_rows(result, [(1, "a\nb", 0), (2, "c\nd", 0), (3, "", 1)])


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, "one"),
        (5, "one"),
        (None, "a\nb"),
        (7, "a\nb"),
        (7, "a\nb"),
    ]
    rows += [(8, "a\nb"), (8, "a\nb"), (8, "x\ny")]
    result = remove_repeated_chunks(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected = [
        (doc_id, "", 1) if text == "a\nb" and doc_id != 7 else (doc_id, text, 0)
        for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", "text", "n_chunks_removed"), expected)
    assert_conflicting_columns_preserved(result)
    assert collect_rows(remove_repeated_chunks(make_documents_df(spark, []))) == []


def test_handles_long_document_and_heavily_duplicated_passage(spark, no_broadcasts):
    common_text = make_lines("common", 12)
    long_text = make_lines("long", 20_000)
    rows = [
        (0, f"{long_text}\n{long_text}"),
        *((n, f"{make_lines(n, 2)}\n{common_text}") for n in range(1, 500)),
    ]
    assert_same_rows(
        remove_repeated_chunks(make_documents_df(spark, rows)), reference_dedup(rows)
    )
