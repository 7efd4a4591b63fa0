"""Read JSON responses without a declared schema: flatten their values and infer record schemas."""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.sources.responses import (
    decode_document,
    with_parsed_document,
    with_elements,
)
from marketframe.workspace import truncate_lineage

CONTAINERS = ("object", "array")

_PATH_STEPS_SCHEMA = "array<struct<member: string, position: int>>"
_CHILD_SCHEMA = "struct<key: string, value: variant>"
# Nesting levels expanded per pass. The first pass covers most responses; deeper ones continue in larger passes.
_FIRST_LEVELS, _LATER_LEVELS = 4, 12
# Maps Spark's variant type names to the SQL types to read them as. Conflicting types become JSON strings.
_VARIANT_TO_SQL_TYPE = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING"}
_VARIANT_TYPE_PATTERN = re.compile(
    rf"`[^`]*`|\b({'|'.join(_VARIANT_TO_SQL_TYPE)})\b(?!:)"
)


def flatten_json_values(payloads: DataFrame) -> DataFrame:
    """Return one row per value, at any depth, of each response that is a well-formed JSON object or array.

    `steps` locates the value by its actual `member` names and array `position`s. `path` is normalized so
    that all values of a field share it: `[]` replaces an array index, and `*` replaces a name that starts
    with a digit, such as a date. `json_type` is the value's type, and `value` holds the text of a string,
    number or boolean. For duplicate member names, only the last is kept. Requires no shuffle.
    """
    null_string = F.lit(None).cast("string")
    unvisited_df = with_parsed_document(payloads).select(
        *("payload_id", "dataset", "fetched_at", "shared_levels", "first_position"),
        F.lit("$").alias("path"),
        F.array().cast(_PATH_STEPS_SCHEMA).alias("steps"),
        *(null_string.alias(name) for name in ("json_type", "value")),
        F.col("document").alias("node"),
    )
    pass_dfs = []
    while not pass_dfs or not unvisited_df.isEmpty():
        levels = _LATER_LEVELS if pass_dfs else _FIRST_LEVELS
        pass_dfs.append(
            truncate_lineage(
                _resolve_scalars(
                    reduce(
                        lambda df, _: _expand_containers(df),
                        range(levels),
                        unvisited_df,
                    )
                )
            )
        )
        unvisited_df = pass_dfs[-1].filter(F.col("node").isNotNull())
    is_visited = F.col("node").isNull() & F.col("json_type").isNotNull()
    values_df = reduce(DataFrame.union, pass_dfs).filter(
        is_visited & (F.size("steps") >= F.col("shared_levels"))
    )
    return values_df.drop("node", "shared_levels", "first_position")


def build_field_inventory(values_df: DataFrame) -> DataFrame:
    """Return counts and first/last seen times per dataset, `path` and type. `mixed` flags multiple non-null types."""
    group_keys = ["dataset", "path", "json_type"]
    n_types = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy("dataset", "path")
    )
    return (
        values_df.groupBy(*group_keys, "payload_id", "fetched_at")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("n_values"),
            F.count("*").alias("n_payloads"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("mixed", n_types > 1)
    )


def infer_records(payloads: DataFrame, dataset: str, path: str = "$") -> DataFrame:
    """Return the objects in the array at `path` of a dataset's responses, keyed by `payload_id` and `position`.

    `record` is a struct with the union of their fields, by name. Each task merges the schemas of its own
    rows, so only the merged schema reaches the driver. Fields with conflicting types are read as strings.
    """
    responses_df = with_parsed_document(payloads.filter(F.col("dataset") == dataset))
    elements_df = with_elements(
        responses_df, ["payload_id"], decode_document("array<variant>", path), "record"
    )
    records_df = elements_df.filter(F.to_json("record").startswith("{"))
    merged_schema = (
        records_df.agg(F.schema_of_variant_agg("record")).first()[0] or "VOID"
    )
    schema = _VARIANT_TYPE_PATTERN.sub(
        lambda match: _VARIANT_TO_SQL_TYPE.get(match[1], match[0]), merged_schema
    )
    return records_df.select(
        "payload_id",
        "position",
        F.try_variant_get("record", "$", schema).alias("record"),
    )


def _resolve_scalars(df: DataFrame) -> DataFrame:
    """Set `json_type` and `value` for each scalar `node`, and clear the node to mark it as visited."""
    # Skip containers: a string cast would serialize the whole subtree, and `schema_of_variant` would traverse it.
    is_container = _object_members().isNotNull() | _array_elements().isNotNull()
    node_type = F.schema_of_variant("node")
    json_type = (
        F.when(node_type == "STRING", "string")
        .when(node_type == "BOOLEAN", "boolean")
        .when(node_type == "VOID", "null")
    )
    is_scalar = F.col("is_plain")
    resolved_columns = {
        "json_type": F.when(is_scalar, json_type.otherwise("number")).otherwise(
            F.col("json_type")
        ),
        "value": F.when(is_scalar, F.col("node").cast("string")).otherwise(
            F.col("value")
        ),
        "node": F.when(~is_scalar, F.col("node")),
    }
    flagged_df = df.withColumn("is_plain", F.col("node").isNotNull() & ~is_container)
    return flagged_df.withColumns(resolved_columns).drop("is_plain")


def _expand_containers(df: DataFrame) -> DataFrame:
    """Mark each object or array `node` as visited and add a row for each of its children.

    Casting to a map or array gives each child its own variant. `variant_explode` would copy the whole
    body's key dictionary to every child, which is quadratic for a series keyed by date.
    """
    members = F.col("members")
    elements = F.col("elements")
    name = F.col("child.key")
    array_entries = F.arrays_zip(F.array().cast("array<string>"), elements).cast(
        f"array<{_CHILD_SCHEMA}>"
    )
    parent_placeholder = F.array(F.lit(None).cast(_CHILD_SCHEMA))
    entries = F.concat(
        parent_placeholder, F.coalesce(F.map_entries(members), array_entries, F.array())
    )
    container_type = F.when(members.isNotNull(), "object").when(
        elements.isNotNull(), "array"
    )

    offset = F.when(
        F.size("steps") + 1 == F.col("shared_levels"), F.col("first_position")
    ).otherwise(0)
    step = F.struct(
        name.alias("member"),
        F.when(name.isNull(), F.col("number") - 1 + offset).alias("position"),
    )
    segment = (
        F.when(name.isNull(), "[]")
        .when((name >= "0") & (name < ":"), ".*")
        .otherwise(F.concat(F.lit("."), name))
    )
    child_columns = {
        "path": F.concat("path", segment),
        "steps": F.array_append("steps", step),
        "json_type": F.lit(None),
        "node": F.col("child.value"),
    }
    return (
        df.withColumns({"members": _object_members(), "elements": _array_elements()})
        .withColumn("json_type", F.coalesce(container_type, "json_type"))
        .withColumn("node", F.when(container_type.isNull(), F.col("node")))
        .select(*df.columns, F.posexplode(entries).alias("number", "child"))
        .withColumns(
            {
                key: F.when(F.col("number") > 0, expr).otherwise(F.col(key))
                for key, expr in child_columns.items()
            }
        )
        .select(df.columns)
    )


def _object_members() -> Column:
    return F.try_variant_get("node", "$", "map<string,variant>")


def _array_elements() -> Column:
    return F.try_variant_get("node", "$", "array<variant>")
