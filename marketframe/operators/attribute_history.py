"""Build a type 2 slowly changing dimension (SCD) history from snapshots of company attributes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.times import DAY, MILLISECOND, time_literal
from marketframe.operators.series import Series, with_previous

# Polling frequency is unbounded, so each company's snapshots are compared in quarterly blocks.
_SNAPSHOT_SERIES = Series(("symbol",), "fetched_at", spans=(91 * DAY // MILLISECOND,))


def attribute_versions(profiles: DataFrame) -> DataFrame:
    """Return one row per `version` of a company's `attribute`: consecutive snapshots with the same `value`.

    A version is valid over [`valid_from`, `valid_to`), and `valid_to` is null for the current one. Null is
    a regular value, a snapshot without the attribute closes the version, and empty snapshots are ignored.
    Each snapshot is diffed against the previous one, so only the changes are exploded and shuffled again.
    """
    current = F.col("attributes")
    previous = F.col("previous")

    def get_entry(snapshot: Column, key: Column) -> Column:
        return F.when(
            F.map_contains_key(snapshot, key), F.struct(snapshot[key].alias("value"))
        )

    all_keys = F.array_union(
        F.map_keys(current), F.coalesce(F.map_keys(previous), F.array())
    )
    changed_keys = F.filter(
        all_keys,
        lambda key: ~get_entry(current, key).eqNullSafe(get_entry(previous, key)),
    )
    changes = F.transform(
        changed_keys,
        lambda key: F.struct(
            key.alias("attribute"), get_entry(current, key).alias("entry")
        ),
    )
    snapshots = profiles.filter(F.size(current) > 0).dropDuplicates(
        ["symbol", "fetched_at"]
    )
    window = Window.partitionBy("symbol", "attribute").orderBy("fetched_at")
    return (
        with_previous(snapshots, _SNAPSHOT_SERIES, {"previous": current})
        .select("symbol", "fetched_at", F.inline(changes))
        .withColumn("version", F.count("entry").over(window).cast("int"))
        .withColumn("valid_to", F.lead("fetched_at").over(window))
        .dropna(subset=["entry"])
        .select(
            "symbol",
            "attribute",
            "version",
            "entry.value",
            F.col("fetched_at").alias("valid_from"),
            "valid_to",
        )
    )


def attributes_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the attribute versions that were valid at `as_of`."""
    as_of_ts = time_literal(as_of)
    return versions.filter(
        (F.col("valid_from") <= as_of_ts)
        & F.coalesce(F.col("valid_to") > as_of_ts, F.lit(True))
    )
