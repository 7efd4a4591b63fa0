"""Shared helpers for raw provider responses: recency ordering, JSON parsing and failure classification."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import fully_matches
from marketframe.operators.revisions import latest_per_key
from marketframe.session import ALLOW_DUPLICATE_KEYS_CONF
from marketframe.sources.large_bodies import CHUNK_COLUMNS, chunk_payloads

# Sort keys that order responses, and the records within them, by recency.
RESPONSE_RECENCY = ("fetched_at", "payload_id")
RECORD_RECENCY = (*RESPONSE_RECENCY, "position")

CSV_DATASETS = ("ipo", "wide_prices")

_WHITESPACE_PATTERN = r"[ \t\r\n]*"
# Random, so that a response body cannot spoof it.
_END_SENTINEL = uuid.uuid4().hex


def param(name: str) -> Column:
    """Return a request parameter, or null if it was not sent."""
    return F.try_element_at("params", F.lit(name))


def get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, dropping records with a null in any key column."""
    keyed_df = df.dropna(subset=list(keys))
    return latest_per_key(keyed_df, keys, RECORD_RECENCY).drop(*RECORD_RECENCY)


def with_parsed_document(payloads: DataFrame) -> DataFrame:
    """Add `document`: the body parsed as a variant, or null unless it is exactly one JSON object or array.

    A very large body yields one row per chunk; see `chunk_payloads`. To customize the size
    threshold, pass the responses through that function first.

    Unlike `from_json`, a variant lets one mistyped record fail without affecting the others. Two
    parser quirks need workarounds. It ignores anything after the first value, so the body is wrapped
    in an array that ends with a sentinel the parser must reach. It also rejects duplicate keys unless
    the session allows them, in which case the last value is kept. There is no per-call option for
    this, so the session config is enabled here if it is unset.
    """
    conf = payloads.sparkSession.conf
    if conf.get(ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    if not set(CHUNK_COLUMNS) <= set(payloads.columns):
        payloads = chunk_payloads(payloads)
    is_fully_parsed = F.try_variant_get("_parsed", "$[1]", "string") == _END_SENTINEL
    return (
        payloads.withColumn("_parsed", F.try_parse_json(_wrap_body_with_sentinel()))
        .withColumn(
            "document",
            F.when(is_fully_parsed, F.try_variant_get("_parsed", "$[0]", "variant")),
        )
        .drop("_parsed")
    )


def _wrap_body_with_sentinel() -> Column:
    """Wrap the body and the end sentinel in a JSON array; null unless the body starts like an object or array."""
    is_container = F.col("piece").rlike(rf"\A{_WHITESPACE_PATTERN}[\[{{]")
    return F.when(
        is_container, F.concat(F.lit("["), "piece", F.lit(f',"{_END_SENTINEL}"]'))
    )


def decode_document(schema: str, path: str = "$") -> Column:
    """Cast the document's value at `path` to `schema`. Values that do not match the schema become null."""
    return F.try_variant_get("document", path, schema)


def with_elements(
    responses: DataFrame, columns: Sequence[str], array: Column, name: str
) -> DataFrame:
    """Explode `array` into column `name`, keeping `columns`. `position` is the index in the unchunked array."""
    exploded_df = responses.select(
        *columns, "first_position", F.posexplode(array).alias("position", name)
    )
    return exploded_df.withColumn(
        "position", F.col("position") + F.col("first_position")
    ).drop("first_position")


def members() -> Column:
    """Return the document's top-level members as a map of variants, or null if it is not an object."""
    return decode_document("map<string,variant>")


def json_text(value: Column) -> Column:
    """Return the text of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Return a JSON number that has no fraction or exponent and fits a bigint, or null for any other value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def with_failure_reason(payloads: DataFrame) -> DataFrame:
    """Add the parsed `document`, the failure `reason` (null on success) and any provider notice as `message`.

    The reason is the first that applies: `empty`, `notice` (the provider sent a message instead
    of data), `no_data` (an empty object or a bare error) or `malformed`.
    """
    body = F.col("body")
    is_parseable = F.when(
        F.col("dataset").isin(*CSV_DATASETS), body.rlike(r"\A[^\n,]*,")
    ).otherwise(F.col("document").isNotNull())
    reason = (
        F.when(body.isNull() | fully_matches(body, _WHITESPACE_PATTERN), "empty")
        .when(F.col("message").isNotNull(), "notice")
        .when(F.size(F.array_remove(F.map_keys(members()), "error")) == 0, "no_data")
        .when(~is_parseable, "malformed")
    )
    message = json_text(decode_document("variant", "$.Information"))
    first_chunks_df = (
        with_parsed_document(payloads)
        .filter(F.col("shared_levels") == 0)
        .drop(*CHUNK_COLUMNS)
    )
    return first_chunks_df.withColumn("message", message).withColumn("reason", reason)


def drop_null_decoded(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where a column decoded from the body is null.

    Spark would push a plain filter below the projection and reparse the body for each column reference.
    """
    return df.withColumn(column, F.explode(F.array_compact(F.array(column))))


def failed_responses(payloads: DataFrame) -> DataFrame:
    """Return the failed responses with their request, body, `message` and `reason`."""
    return drop_null_decoded(with_failure_reason(payloads), "reason").drop("document")


def select_reject_reasons(rejected_df: DataFrame) -> DataFrame:
    """Select the failure details of rejected responses, omitting their requests and bodies."""
    return rejected_df.select(
        "payload_id", "dataset", "fetched_at", "reason", "message"
    )


def get_failed_requests(payloads: DataFrame) -> DataFrame:
    """Return the requests whose latest response failed, with its `reason` and a summary of their attempts.

    `request` holds the parameters as JSON sorted by key, so that a retry matches the original request.
    """
    request = F.to_json(F.map_from_entries(F.sort_array(F.map_entries("params"))))
    succeeded_at = F.when(F.col("reason").isNull(), F.col("fetched_at"))
    return (
        with_failure_reason(payloads)
        .groupBy("dataset", request.alias("request"))
        .agg(
            F.max_by("reason", F.struct(*RESPONSE_RECENCY)).alias("reason"),
            F.count("*").alias("attempts"),
            F.max("fetched_at").alias("last_attempt"),
            F.max(succeeded_at).alias("last_success"),
        )
        .filter(F.col("reason").isNotNull())
    )


def member_counts(payloads: DataFrame) -> DataFrame:
    """Count each dataset's responses per top-level JSON key, with the times it was first and last seen."""
    json_keys = F.explode(F.map_keys(members())).alias("json_key")
    return (
        with_parsed_document(payloads)
        .filter(F.col("shared_levels") < 2)
        .select("dataset", "fetched_at", json_keys)
        .groupBy("dataset", "json_key")
        .agg(
            F.count("*").alias("n_payloads"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
