"""Tests for the transactional table store and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from marketframe.storage.store import Extent, Store, Table
from marketframe.workspace import get_shared_folder
from tests.support import assert_same_rows, make_df

SCHEMA = "id int, value string, year int"
FACTS_TABLE = Table("facts", SCHEMA, keys=("id", "year"), partition="year")
APPEND_ONLY_TABLE = Table(
    "log", SCHEMA, keys=("id", "year"), partition="year", append_only=True
)
UNPARTITIONED_TABLE = Table("flat", SCHEMA, keys=("id",))


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


def test_failed_transaction_leaves_all_tables_unchanged(spark, tmp_path, rows):
    store = Store(spark, tmp_path)
    with store.transaction() as txn:
        txn.put(FACTS_TABLE, rows((1, "old", 2023)))

    with pytest.raises(Exception, match="lost"), store.transaction() as txn:
        txn.put(FACTS_TABLE, rows((1, "new", 2023)))
        txn.put(
            APPEND_ONLY_TABLE,
            rows((1, "new", 2023)).withColumn(
                "value", F.raise_error("lost").cast("string")
            ),
        )

    reopened_store = Store(spark, tmp_path)
    assert_same_rows(reopened_store.read(FACTS_TABLE), [(1, "old", 2023)])
    assert_same_rows(reopened_store.read(APPEND_ONLY_TABLE), [])
    with reopened_store.transaction() as txn:
        txn.put(FACTS_TABLE, rows((2, "later", 2023)))
        assert not reopened_store.unused_folders()
    assert len(reopened_store.unused_folders()) == 1
    assert_same_rows(store.read(FACTS_TABLE), [(1, "old", 2023), (2, "later", 2023)])


def test_noop_transaction_does_not_commit_new_version(spark, tmp_path, rows):
    store = Store(spark, tmp_path)
    for _ in range(2):
        with store.transaction() as txn:
            txn.put_new(APPEND_ONLY_TABLE, rows((1, "a", 2023)))
            txn.put_newer(UNPARTITIONED_TABLE, rows((1, "a", 2023)), ["year"])
    assert store.version == 1


def test_replace_writes_only_changed_rows(spark, tmp_path, rows):
    store = Store(spark, tmp_path)
    with store.transaction() as txn:
        txn.put(
            FACTS_TABLE,
            rows(
                (1, "same", 2023), (2, "old", 2023), (3, "moves", 2023), (4, None, 2023)
            ),
        )
    changed_rows = [(2, None, 2023), (3, "moves", 2024)]
    with store.transaction() as txn:
        written_df = txn.replace(
            FACTS_TABLE, txn.read(FACTS_TABLE), rows((1, "same", 2023), *changed_rows)
        )
    assert_same_rows(written_df, changed_rows)
    assert_same_rows(store.read(FACTS_TABLE), [(1, "same", 2023), *changed_rows])


def test_read_for_prunes_partitions_not_in_batch(spark, tmp_path, rows):
    store = Store(spark, tmp_path)
    with store.transaction() as txn:
        txn.put(APPEND_ONLY_TABLE, rows((1, "a", 2022), (2, "b", 2023)))
    with store.transaction() as txn:
        [path] = txn.read_for(
            APPEND_ONLY_TABLE, rows((3, "c", 2023), (4, "d", 2024))
        ).inputFiles()
    assert "year=2023" in path


def test_small_batch_reads_matching_keys_and_upserts_into_large_table(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr("marketframe.storage.store._SMALL_TABLE_BYTES", 0)
    store = Store(spark, tmp_path)
    with store.transaction() as txn:
        txn.put(FACTS_TABLE, rows((1, "b", 2023), (2, "b", 2023), (3, "b", 2023)))
    batch_df = rows((1, "a", 2023), (2, "c", 2023), (4, "a", 2023))
    extent = Extent.of(batch_df, "year")
    with store.transaction() as txn:
        assert_same_rows(
            txn.read_matching(FACTS_TABLE, batch_df, extent),
            [(1, "b", 2023), (2, "b", 2023)],
        )
        assert_same_rows(
            txn.put_newer(FACTS_TABLE, batch_df, ["value"], extent),
            [(2, "c", 2023), (4, "a", 2023)],
        )


def test_partitions_over_max_layers_are_compacted_without_deleting_files(
    spark, tmp_path, rows
):
    store = Store(spark, tmp_path, max_layers=2)
    for row_id in range(5):
        files_before = set(tmp_path.rglob("*.parquet"))
        with store.transaction() as txn:
            txn.put(APPEND_ONLY_TABLE, rows((row_id, "x", 2023)))
            txn.replace(FACTS_TABLE, txn.read(FACTS_TABLE), rows((row_id, "x", 2023)))
        assert files_before < set(tmp_path.rglob("*.parquet"))
    assert_same_rows(
        store.read(APPEND_ONLY_TABLE), [(row_id, "x", 2023) for row_id in range(5)]
    )
    assert_same_rows(store.read(FACTS_TABLE), [(4, "x", 2023)])
    assert len(store.read(APPEND_ONLY_TABLE).inputFiles()) == 1

    active_files = {
        Path(urlparse(uri).path)
        for table in (APPEND_ONLY_TABLE, FACTS_TABLE)
        for uri in store.read(table).inputFiles()
    }
    unused_files = {
        file
        for folder in store.unused_folders()
        for file in Path(folder).glob("*.parquet")
    }
    assert unused_files == set(tmp_path.rglob("*.parquet")) - active_files


def test_compaction_skips_large_layer_and_preserves_deletes(spark, tmp_path, rows):
    store = Store(spark, tmp_path, max_layers=2)
    with store.transaction() as txn:
        large_df = spark.range(5_000).selectExpr(
            "int(id)", "md5(string(id)) AS value", "2023 AS year"
        )
        [large_file] = txn.put(FACTS_TABLE, large_df).inputFiles()
    for row_id in (1, 2):
        with store.transaction() as txn:
            txn.replace(
                FACTS_TABLE, txn.read(FACTS_TABLE).filter(F.col("id") == row_id), rows()
            )
    files = store.read(FACTS_TABLE).inputFiles()
    assert len(files) == 2 and large_file in files
    assert_same_rows(
        store.read(FACTS_TABLE).filter("id < 4").select("id"), [(0,), (3,)]
    )


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path, rows):
    with pytest.raises(FileExistsError), Store(
        spark, tmp_path
    ).transaction() as slow_txn:
        slow_txn.put(UNPARTITIONED_TABLE, rows((1, "slow", 2023)))
        with Store(spark, tmp_path).transaction() as quick_txn:
            quick_txn.put(UNPARTITIONED_TABLE, rows((1, "quick", 2023)))
    assert_same_rows(
        Store(spark, tmp_path).read(UNPARTITIONED_TABLE), [(1, "quick", 2023)]
    )


def test_store_rejects_mismatched_settings(spark, tmp_path, rows):
    with Store(spark, tmp_path, {"size": 50}).transaction() as txn:
        txn.put(UNPARTITIONED_TABLE, rows((1, "a", 2023)))
    with pytest.raises(ValueError, match="was built with"):
        Store(spark, tmp_path, {"size": 60})


def test_shared_folder_has_no_local_fallback_on_cluster():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
        )
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
