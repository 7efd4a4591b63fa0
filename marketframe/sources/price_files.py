"""Load prices from landed CSV or JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.sources.downloads import current_prices
from marketframe.sources.landed import PRICES
from marketframe.storage.results import write_result

_FORMAT_OPTIONS = {
    # With Spark's default `nullValue`, a quoted empty string would also be read as null.
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "nullValue": "\x00",
    },
    "json": {},
}
FILE_FORMATS = tuple(_FORMAT_OPTIONS)


def load_price_files(
    spark: SparkSession,
    landing_dir: str,
    file_format: str,
    output_dir: str,
    **options: str,
) -> DataFrame:
    """Load a directory of price files and return the latest download per symbol and date.

    Files are parsed once into the Parquet table `<output_dir>/lines`, which is overwritten on rerun.
    Valid records go to the `status=loaded` partition. Records that do not match the schema or lack a
    symbol, date or download time go to `status=quarantined`, with the text of corrupt records in
    `raw_line`. `options` are passed to the Spark reader.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file_format must be one of {FILE_FORMATS}, got {file_format!r}"
        )
    raw_df = (
        spark.read.format(file_format)
        .schema(f"{PRICES.schema}, raw_line string")
        .options(mode="PERMISSIVE", columnNameOfCorruptRecord="raw_line")
        .options(**{**_FORMAT_OPTIONS[file_format], **options})
        .load(landing_dir)
    )
    is_valid = F.col("raw_line").isNull()
    for required_col in ("symbol", "date", "fetched_at"):
        is_valid &= F.col(required_col).isNotNull()
    flagged_df = raw_df.withColumn(
        "status", F.when(is_valid, "loaded").otherwise("quarantined")
    )
    stored_df = write_result(
        spark,
        lambda: flagged_df,
        output_dir,
        "lines",
        replace=True,
        partition=["status"],
    )
    return current_prices(
        stored_df.filter(F.col("status") == "loaded").drop("raw_line", "status")
    )
