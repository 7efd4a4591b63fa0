"""Tests that pages round-trip through WARC archives and that the archives are deterministic."""

import gzip
import hashlib
from datetime import datetime

import pytest

from marketframe.llm import queries
from marketframe.llm.statements import ARCHIVED_PAGES_SQL
from marketframe.llm.warc import read_archives, write_archives
from marketframe.llm.warc_records import CaptureMetadata, format_record
from marketframe.storage.folders import Folder
from tests.llm.support import prose, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    run_sql,
    arrow_to_tuples,
)

PAGES = [
    (n, f"http://site.test/{n}", prose(n % 150 if n % 3 else "hot", 80))
    for n in range(300)
]
# Synthetic edge cases, including attempts to inject WARC headers and record delimiters.
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://site.test/é \r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n\0€"),
    (4, "http://site.test/long", prose("long", 400_000)),
    (-5, "http://site.test/copy", "\r\n\r\nWARC/1.1\r\n\r\n\0€"),
]


def make_pages_df(spark, rows):
    return make_df(spark, rows, "page_id long, url string, html string")


def read_archive_bytes(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_query_matches_reference_sql(spark, small_data, tmp_path):
    make_pages_df(
        spark, EDGE_CASE_PAGES + PAGES[10:] + PAGES[140:]
    ).toPandas().to_parquet(tmp_path / "pages.parquet")
    for data_dir in (small_data, str(tmp_path)):
        assert_same_rows(
            queries.archived_pages(spark, data_dir),
            arrow_to_tuples(run_sql(ARCHIVED_PAGES_SQL, data_dir)),
        )


def test_record_conforms_to_warc_spec():
    warc_header, http_header, payload, trailer = format_record(
        CaptureMetadata(7, "http://site.test/"), b"abc", "2024-01-02T03:04:05Z"
    ).split(b"\r\n\r\n")
    version, *lines = warc_header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert (version, payload, trailer) == ("WARC/1.1", b"abc", b"")
    assert fields["WARC-Payload-Digest"] == "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    assert fields["WARC-Record-ID"].startswith("<urn:uuid:") and http_header.startswith(
        b"HTTP/1.1 200 OK\r\n"
    )
    assert int(fields["Content-Length"]) == len(http_header) + 4 + 3


def test_archives_are_sorted_rotated_deterministic_and_match_manifest(
    spark, tmp_path, request
):
    options = {
        "captured_at": datetime(2024, 1, 2),
        "file_bytes": 20_000,
        "min_shards": 3,
    }
    manifest = collect_rows(
        write_archives(
            make_pages_df(spark, PAGES), str(tmp_path / "a"), **options
        ).orderBy("file")
    )
    request.getfixturevalue("no_broadcasts")
    write_archives(
        make_pages_df(spark, PAGES[::-1]).repartition(5),
        str(tmp_path / "b é%20"),
        **options,
    )
    files = read_archive_bytes(tmp_path / "a")
    assert files == read_archive_bytes(tmp_path / "b é%20")

    manifest_entries = [
        (name, size, checksum) for name, _, _, size, checksum in manifest
    ]
    assert manifest_entries == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert {row[1] for row in manifest} == {0, 1, 2} and len(manifest) > 6
    assert all(
        19_000 < row[3] <= 20_000
        for row, next_row in zip(manifest, manifest[1:])
        if row[1] == next_row[1]
    )
    lines = gzip.decompress(b"".join(files.values())).split(b"\r\n")
    assert [int(line[9:]) for line in lines if line.startswith(b"Page-ID: ")] == list(
        range(300)
    )
    assert lines.count(b"WARC-Date: 2024-01-02T00:00:00Z") == 300
    assert not list(tmp_path.glob("*/_draft*"))


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [
        *EDGE_CASE_PAGES,
        *EDGE_CASE_PAGES,
        (None, "http://site.test/", "no id"),
        (1, None, "same id"),
    ]
    write_archives(
        with_conflicting_columns(make_pages_df(spark, rows)),
        str(tmp_path),
        min_revisit_bytes=1,
        file_bytes=1000,
    )
    expected = [
        (1, "about:blank", "response", b""),
        (1, "about:blank", "response", b"same id"),
        (2, "about:blank", "response", b""),
        (
            3,
            "http://site.test/%C3%A9%20%0D%0AWARC-Type:%20revisit",
            "response",
            EDGE_CASE_PAGES[2][2].encode(),
        ),
        (4, "http://site.test/long", "response", EDGE_CASE_PAGES[3][2].encode()),
        (-5, "http://site.test/copy", "revisit", None),
        (None, "http://site.test/", "response", b"no id"),
    ]
    expected_duplicates = [
        (1, "about:blank", "response", b""),
        (2, "about:blank", "response", b""),
        *((page_id, url, "revisit", None) for page_id, url, _, _ in expected[3:6]),
    ]
    records_df = read_archives(spark, str(tmp_path))
    assert_same_rows(
        records_df.select("page_id", "url", "record_type", "payload"),
        expected + expected_duplicates,
    )
    assert records_df.select("record_id").distinct().count() == len(rows)


def test_pages_with_duplicate_ids_are_sharded_evenly_and_deterministically(
    spark, tmp_path
):
    rows = [(7, url, html) for _, url, html in PAGES + PAGES[:50]]
    manifest_df = write_archives(
        make_pages_df(spark, rows), str(tmp_path / "a"), min_shards=5
    )
    record_counts = [count for (count,) in collect_rows(manifest_df.select("records"))]
    assert sum(record_counts) == len(rows) and max(record_counts) < len(rows) / 4
    write_archives(
        make_pages_df(spark, rows[::-1]).repartition(3),
        str(tmp_path / "b"),
        min_shards=5,
    )
    assert read_archive_bytes(tmp_path / "a") == read_archive_bytes(tmp_path / "b")


def test_handles_empty_input(spark, tmp_path):
    assert collect_rows(write_archives(make_pages_df(spark, []), str(tmp_path))) == []
    assert collect_rows(read_archives(spark, str(tmp_path))) == []


def test_interrupted_write_can_be_retried_and_corruption_is_detected(
    spark, tmp_path, monkeypatch
):
    def write_pages():
        write_archives(make_pages_df(spark, PAGES), str(tmp_path), min_shards=2)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "rename", lambda *_: 1 / 0)
        write_pages()
    uncommitted_files = read_archive_bytes(tmp_path)
    assert uncommitted_files and not (tmp_path / "manifest").exists()
    write_pages()
    assert read_archive_bytes(tmp_path) == uncommitted_files and read_archives(
        spark, str(tmp_path)
    ).count() == len(PAGES)
    with pytest.raises(FileExistsError):
        write_pages()

    # Simulate corruption by changing one word in the payloads.
    name, data = uncommitted_files.popitem()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b" the ", b" teh "))
    )
    with pytest.raises(Exception, match="does not match its digest"):
        read_archives(spark, str(tmp_path)).count()
