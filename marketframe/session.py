"""Build Spark sessions with the configuration the jobs are tuned for."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams rerun the same plans every micro-batch, and these exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    "spark.ui.enabled": "false",
}

_SMALL_TASK_BYTES = 8 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one set by spark-submit is used."""
    builder = SparkSession.builder.appName("marketframe")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def with_shuffle_partitions(spark: SparkSession, partitions: int) -> SparkSession:
    """Derive a session on the same cluster with a different partition count for shuffles and new streams."""
    return _with_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)})


def with_small_tasks(spark: SparkSession, n_bytes: int) -> SparkSession:
    """Derive a session with enough shuffle partitions to keep tasks small for a table of `n_bytes`.

    AQE coalesces partitions by compressed size. Narrow rows compress to a few bytes each, so with the
    default settings a single task would aggregate ten million rows.
    """
    partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_bytes / _SMALL_TASK_BYTES),
    )
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_SMALL_TASK_BYTES),
    }
    return _with_settings(spark, settings)


def _with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    new_session = spark.newSession()
    merged_settings = {**spark.conf.getAll, **settings}
    for name, value in merged_settings.items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    return new_session
