"""Tests for parsing very large or schemaless responses. All response bodies are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketframe.sources import json_responses
from marketframe.sources.landed import PAYLOADS
from marketframe.sources.large_bodies import BodyChunk, chunk_payloads, split_body
from marketframe.sources.response_fields import (
    build_field_inventory,
    infer_records,
    flatten_json_values,
)
from marketframe.sources.responses import failed_responses, member_counts
from tests.support import assert_same_rows, at, make_df, collect_rows, submit_all

JSON_KEY_STRATEGY = st.text('a1"\\]},é', max_size=3)
JSON_VALUE_STRATEGY = st.recursive(
    st.none() | st.booleans() | st.integers() | JSON_KEY_STRATEGY,
    lambda children: st.lists(children, max_size=5)
    | st.dictionaries(JSON_KEY_STRATEGY, children, max_size=5),
    max_leaves=12,
)
DECODERS = (
    json_responses.daily_stock_bars,
    json_responses.series_fields,
    json_responses.earnings_reports,
    json_responses.candles,
    json_responses.polled_trades,
    json_responses.trending_coins,
    json_responses.daily_stock_failures,
    failed_responses,
    member_counts,
)


def make_responses_df(spark, *bodies):
    return make_df(
        spark,
        [(n, "earnings", {}, at(n), body) for n, body in enumerate(bodies)],
        PAYLOADS.schema,
    )


def reassemble_pieces(chunks):
    document = json.loads(chunks[0].text)
    for text, shared_levels, first_position in chunks[1:]:
        target, fragment = document, json.loads(text)
        if shared_levels == 2:
            ((key, fragment),) = fragment.items()
            target = document[key]
        assert len(target) == first_position
        target.extend(fragment) if isinstance(target, list) else target.update(fragment)
    return document


def walk_json(value, path=()):
    """Yield (path, JSON type, scalar value) for every node, mirroring `flatten_json_values`."""
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    is_scalar = isinstance(value, str | int | float)
    yield str(path), json_types.get(type(value), "number"), (
        json.dumps(value).strip('"') if is_scalar else None
    )
    if isinstance(value, dict | list):
        for key in value if isinstance(value, dict) else range(len(value)):
            yield from walk_json(value[key], (*path, key))


@settings(max_examples=150)
@given(
    st.lists(JSON_VALUE_STRATEGY)
    | st.dictionaries(JSON_KEY_STRATEGY, JSON_VALUE_STRATEGY),
    st.integers(1, 60),
    st.sampled_from([None, 1]),
)
def test_chunks_reassemble_to_original_document(document, chunk_size, indent):
    assert (
        reassemble_pieces(
            split_body(
                json.dumps(document, indent=indent, ensure_ascii=False), chunk_size
            )
        )
        == document
    )


def test_duplicate_keys_keep_last_value_across_chunks():
    body = (
        '{"s": [1, 2, 3, 4, 5, 6], "x": 1, "\\u0073": {"a": 1, "b": 2, "c": 3, "a": 4}}'
    )
    assert reassemble_pieces(split_body(body, 5)) == json.loads(body)


@pytest.mark.parametrize(
    "body",
    [
        "[1, 2",
        "[1, 2] x",
        "[1,]",
        '{"a": [NaN]}',
        '{"a" 1}',
        "{1: 2}",
        "7",
        "<html>",
        " ",
    ],
)
def test_malformed_body_yields_single_null_chunk(body):
    assert split_body(body, 1) == [BodyChunk(None)]


def test_decoder_output_is_unchanged_by_chunking(spark, small_data):
    payloads = PAYLOADS.read(spark, small_data)
    chunks = chunk_payloads(payloads, max_bytes=600).cache()
    assert chunks.count() > 3 * payloads.count()
    futures = submit_all(
        lambda decode: (collect_rows(decode(chunks)), collect_rows(decode(payloads))),
        DECODERS,
    )
    chunks.unpersist()
    for future in futures.values():
        assert_same_rows(*future.result())


def test_flatten_preserves_paths_across_nesting_levels_and_chunks(spark):
    documents = [
        {
            "2024-01-02": {"a.b": [1, -2.5, "3", True, None]},
            "": {},
            "long": [[n, []] for n in range(40)],
        },
        [[[[[[{"deep": [[0], "x"]}]]]]], "y"],
        list(range(70)),
    ]
    values = flatten_json_values(
        chunk_payloads(
            make_responses_df(spark, *map(json.dumps, documents), "[1", None, "7"),
            max_bytes=200,
        )
    )
    actual = [
        (
            payload_id,
            str(
                tuple(
                    step["position"] if step["member"] is None else step["member"]
                    for step in steps
                )
            ),
            *rest,
        )
        for payload_id, steps, *rest in collect_rows(
            values.select("payload_id", "steps", "json_type", "value")
        )
    ]
    assert_same_rows(
        actual,
        [
            (n, *value)
            for n, document in enumerate(documents)
            for value in walk_json(document)
        ],
    )


def test_field_inventory_reports_type_changes_with_timestamps(spark):
    bodies = [
        '{"q": [{"eps": "1", "at": "x"}, {"eps": "2", "at": null}]}',
        '{"q": [{"eps": "0", "eps": 3}]}',
    ] * 2
    inventory = (
        build_field_inventory(flatten_json_values(make_responses_df(spark, *bodies)))
        .filter("path LIKE '$.q[].%'")
        .drop("dataset")
    )
    expected = [
        ("$.q[].eps", "string", 4, 2, at(0), at(2), True),
        ("$.q[].eps", "number", 2, 2, at(1), at(3), True),
        ("$.q[].at", "string", 2, 2, at(0), at(2), False),
        ("$.q[].at", "null", 2, 2, at(0), at(2), False),
    ]
    assert_same_rows(inventory, expected)


def test_infer_records_merges_schemas_without_dropping_fields(spark):
    bodies = (
        '[{"n": 1, "OBJECT": null, "v": 1}, 7]',
        '[{"n": 2, "a VOID": {"b": [true]}, "v": [1]}]',
        "oops",
    )
    records = infer_records(
        make_responses_df(spark, *bodies).repartition(3), "earnings"
    )
    assert collect_rows(records.orderBy("payload_id")) == [
        (0, 0, {"OBJECT": None, "a VOID": None, "n": 1, "v": "1"}),
        (1, 0, {"OBJECT": None, "a VOID": {"b": [True]}, "n": 2, "v": "[1]"}),
    ]
