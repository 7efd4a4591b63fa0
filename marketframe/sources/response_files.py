"""Load saved provider response files into the table that the decoders read.

The source folder holds the raw response bodies and a request log in JSON Lines format:

    <source_dir>/responses/<any path>.json or .csv
    <source_dir>/requests/*.json
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.sources.landed import PAYLOADS, LandedTable
from marketframe.storage.folders import Folder
from marketframe.workspace import truncate_lineage

# `file` is relative to `responses`. `n_bytes` is used to skip files that are still being written.
REQUEST_LOG_SCHEMA = """file string, n_bytes bigint, payload_id bigint, dataset string, params map<string,string>,
    fetched_at timestamp_ntz"""

LOADED = LandedTable(PAYLOADS.name, f"{PAYLOADS.schema}, file string, n_bytes bigint")
QUARANTINE = LandedTable(
    "quarantine", f"{REQUEST_LOG_SCHEMA}, content binary, reason string"
)

_BYTE_ORDER_MARK = "\ufeff"


class ResponseFiles:
    """Loads response files into `output`, which queries on `payloads` can use as their data folder."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output = spark, str(output)

    def load(self, source_dir: str) -> None:
        """Append a folder's new files as text, quarantining those that are not valid UTF-8.

        Content is unchanged except that one leading byte order mark is stripped. A file is ingested once
        the request log lists it with a matching size. Loading is idempotent, even after an interruption.
        """
        existing_ids = (
            self.loaded()
            .select("payload_id")
            .union(self.quarantined().select("payload_id"))
        )
        new_df = (
            self._requests(source_dir)
            .dropDuplicates(["payload_id"])
            .join(existing_ids, "payload_id", "left_anti")
        )
        # Spark does not list empty files, so they appear only in the request log.
        content = F.coalesce("content", F.when(F.col("n_bytes") == 0, F.lit(b"")))
        files_df = new_df.join(
            self._files(source_dir), ["file", "n_bytes"], "left"
        ).withColumn("content", content)
        # Read the many small files only once, and compact them into a few large ones.
        files_df = truncate_lineage(
            files_df.dropna(subset=["content"]).hint("rebalance")
        )

        text = F.col("content").cast("string")
        body = F.when(
            text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
        ).otherwise(text)
        self._append(
            LOADED, files_df.filter(F.is_valid_utf8(text)).withColumn("body", body)
        )
        self._append(
            QUARANTINE,
            files_df.filter(~F.is_valid_utf8(text)).withColumn(
                "reason", _decode_error_reason()
            ),
        )

    def loaded(self) -> DataFrame:
        """Return the loaded responses, each with its source `file` and size in `n_bytes`."""
        return self._read(LOADED)

    def quarantined(self) -> DataFrame:
        """Return the files that are not valid UTF-8, with their raw `content` and a `reason`."""
        return self._read(QUARANTINE)

    def pending(self, source_dir: str) -> DataFrame:
        """Return each `file` that cannot be loaded yet because it is `unlogged`, `missing` or `incomplete`."""
        sizes_df = self._files(source_dir).select(
            "file", F.col("n_bytes").alias("found_bytes")
        )
        reason = (
            F.when(F.col("n_bytes").isNull(), "unlogged")
            .when(F.zeroifnull("found_bytes") == F.col("n_bytes"), None)
            .when(F.col("found_bytes").isNull(), "missing")
            .otherwise("incomplete")
        )
        return (
            self._requests(source_dir)
            .join(sizes_df, "file", "full")
            .select("file", reason.alias("reason"))
            .dropna()
        )

    def _requests(self, source_dir: str) -> DataFrame:
        log_df = self.spark.read.schema(REQUEST_LOG_SCHEMA).json(
            f"{source_dir}/requests"
        )
        return log_df.dropna(
            subset=["file", "n_bytes", "payload_id", "dataset", "fetched_at"]
        )

    def _files(self, source_dir: str) -> DataFrame:
        folder = Folder(self.spark, f"{source_dir}/responses")
        if not folder.exists(""):
            return self.spark.createDataFrame(
                [], "file string, n_bytes bigint, content binary"
            ).limit(0)
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(folder.path)
        )
        relative_path = F.substr("path", F.lit(len(folder.absolute()) + 2))
        return files_df.select(
            relative_path.alias("file"), F.col("length").alias("n_bytes"), "content"
        )

    def _read(self, table: LandedTable) -> DataFrame:
        if Folder(self.spark, table.path(self.output)).exists(""):
            return table.read(self.spark, self.output)
        return self.spark.createDataFrame([], table.schema).limit(0)

    def _append(self, table: LandedTable, df: DataFrame) -> None:
        df.select(self._read(table).columns).write.mode("append").parquet(
            table.path(self.output)
        )


def build_load_report(files: ResponseFiles) -> DataFrame:
    """Return one row per ingested file with its `status`. `request` holds the parameters as a query string."""
    param_pairs = F.transform(
        F.sort_array(F.map_entries("params")),
        lambda pair: F.concat(
            pair["key"], F.lit("="), F.coalesce(pair["value"], F.lit(""))
        ),
    )
    loaded_df = files.loaded().withColumn("status", F.lit("loaded"))
    ingested_df = loaded_df.unionByName(
        files.quarantined().withColumn("status", F.lit("undecodable")),
        allowMissingColumns=True,
    )
    request = F.concat_ws("&", param_pairs).alias("request")
    return ingested_df.select(
        "payload_id", "dataset", request, "fetched_at", "n_bytes", "status", "body"
    )


def _decode_error_reason() -> Column:
    is_utf16 = F.hex(F.substring("content", 1, 2)).isin("FFFE", "FEFF")
    return F.when(is_utf16, "UTF-16 instead of UTF-8").otherwise("invalid UTF-8")
