"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from marketframe.session import build_session
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import land

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # On small tables, the JVM's optimizing compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A zone far from UTC, with a half-hour offset and DST, exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(scale):
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(data_root) / scale)


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    return land(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return land(tmp_path_factory.mktemp("empty"), dict.fromkeys(EDGE_CASE_TABLES, ()))


@pytest.fixture
def many_partitions(spark):
    """Plan small tables like large ones: split skewed partitions, and disable coalescing and auto-broadcast."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)
