"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.operators import joins
from marketframe.workspace import truncate_lineage, new_work_folder


def document_key() -> Column:
    """Return the join and sort key for documents: the id (nulls last), then a hash of the text.

    The key is never null. Duplicate rows share a key, but different texts with the same id do not.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, with underscores appended as needed to avoid colliding with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted_columns_except(df: DataFrame, excluded_names: Collection[str]) -> list[str]:
    """Return the column names not in `excluded_names`, backtick-quoted so that any name can be selected."""
    return [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in excluded_names
    ]


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared work folder and read it back.

    Unlike a checkpoint, this resets Spark's size estimates. In iterative joins they would otherwise
    be squared on every iteration, until multiplying them takes longer than the joins themselves.
    """
    folder = new_work_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def broadcast_if_small(
    df: DataFrame, n_rows: int, max_rows: int | None = None
) -> DataFrame:
    """Hint a broadcast join if `n_rows`, an upper bound in narrow rows, is within the limit, else sort-merge."""
    limit = joins.MAX_BROADCAST_ROWS if max_rows is None else max_rows
    return df.hint("broadcast" if n_rows <= limit else "merge")


def materialize_lookup(df: DataFrame, row_weight: Column | None = None) -> DataFrame:
    """Materialize one side of a join, and broadcast it if it is small enough.

    `row_weight` gives each row's size as an equivalent number of narrow rows. A larger side is
    reshuffled, which lets adaptive query execution split skewed keys on the other side.
    """
    materialized_df = truncate_lineage(df)
    n_rows = materialized_df.agg(
        F.sum(F.lit(1) if row_weight is None else row_weight)
    ).first()[0]
    return broadcast_if_small(materialized_df, n_rows or 0)


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join `findings` to `docs`, and add or replace columns derived from them.

    `findings` has one row per document `key`, with the array column `found`. `build_columns` receives
    that array, which is null for documents without findings.
    """
    key_col = unique_column_name(docs, "_key")
    found_col = unique_column_name(docs, "_found")
    lookup = findings.select(
        F.col("key").alias(key_col), F.col("found").alias(found_col)
    )
    joined = docs.withColumn(key_col, document_key()).join(
        materialize_lookup(lookup, F.size(found_col)), key_col, "left"
    )
    return joined.withColumns(build_columns(F.col(found_col))).drop(key_col, found_col)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
