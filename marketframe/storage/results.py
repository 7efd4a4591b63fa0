"""Write the results of a batch run so that the run can be resumed or repeated."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.storage.folders import Folder

Job = Callable[[], DataFrame]

_INPUT_METADATA_FILE = "_input.json"
_SETTINGS_FILE = "_settings.json"


class InputChangedError(ValueError):
    """Raised when an output folder holds results computed from different input."""


class DataQualityError(ValueError):
    """Raised when rows are not published because too many of them are invalid."""


def write_result(
    spark: SparkSession,
    job: Job,
    output: str,
    name: str,
    replace: bool = False,
    partition: Sequence[str] = (),
    check: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Write a job's result to `<output>/<name>` and read it back.

    An existing complete result is reused unless `replace` is set. A new result is written to a
    staging folder and then renamed, so readers never see partial output. Before the rename, `check` can
    reject it by raising `DataQualityError`. Nothing is deleted: a replaced or rejected result is archived
    next to `output`, and an incomplete folder at the target path is renamed so that Spark ignores it.
    """
    folder, reader = Folder(spark, output), spark.read
    is_complete = folder.exists(f"{name}/_SUCCESS")
    if replace or not is_complete:
        attempt_id, result_df = uuid.uuid4().hex, job()
        staging_dir = f"_draft-{name}-{attempt_id}"
        result_df.write.partitionBy(*partition).parquet(folder / staging_dir)
        try:
            check()
        except DataQualityError:
            folder.set_aside(staging_dir, f"refused-{name}-{attempt_id}")
            raise
        if is_complete:
            folder.set_aside(name, f"replaced-{name}-{attempt_id}")
        elif folder.exists(name):
            folder.rename(name, f"_unfinished-{name}-{attempt_id}")
        folder.rename(staging_dir, name)
        reader = reader.schema(result_df.schema)
    return reader.parquet(folder / name)


def write_all(
    spark: SparkSession,
    jobs: Mapping[str, Job],
    output: str,
    replace: bool = False,
    max_workers: int = 4,
) -> dict[str, DataFrame]:
    """Write each job's result with `write_result` and return the stored DataFrames by job name.

    Up to `max_workers` jobs run concurrently, which keeps executors busy between stages. If one fails,
    the others still finish before the error is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(write_result),
                spark,
                job,
                output,
                name,
                replace,
            )
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}


def write_results(
    spark: SparkSession, jobs: Mapping[str, Job], output: str
) -> DataFrame:
    """Write any missing or incomplete results and return each `job` with its stored `row_count`."""
    count_dfs = (
        stored_df.agg(F.lit(name).alias("job"), F.count("*").alias("row_count"))
        for name, stored_df in write_all(spark, jobs, output).items()
    )
    return reduce(DataFrame.union, count_dfs)


def require_same_input(
    spark: SparkSession,
    input_paths: Sequence[str],
    output: str,
    is_filled: bool = False,
) -> None:
    """Raise `InputChangedError` if input file names, sizes or modification times changed since the run began.

    An already populated output (`is_filled`) is also rejected if it has no input metadata.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(input_paths))
    )
    file_hash = F.xxhash64(
        F.substring_index("path", "/", -1), "length", "modificationTime"
    )
    fingerprint = (
        files_df.agg(
            F.count("*").alias("files"), F.bit_xor(file_hash).alias("checksum")
        )
        .first()
        .asDict()
    )
    folder = Folder(spark, output)
    if (
        is_filled
        and not folder.exists(_INPUT_METADATA_FILE)
        or _get_or_create_metadata(folder, _INPUT_METADATA_FILE, fingerprint)
        != fingerprint
    ):
        raise InputChangedError(
            f"{output} holds results of other input; give this run a new folder"
        )


def require_same_settings(folder: Folder, settings: Mapping[str, object]) -> None:
    """Raise if the folder was initialized with different settings, since old and new rows would be incompatible."""
    requested = {name: str(value) for name, value in settings.items()}
    if (
        stored := _get_or_create_metadata(folder, _SETTINGS_FILE, requested)
    ) != requested:
        raise ValueError(f"{folder.path} was built with {stored}, not with {requested}")


def _get_or_create_metadata(folder: Folder, name: str, content: dict) -> dict:
    if not folder.exists(name):
        folder.publish_json(name, content)
    return folder.read_json(name)
