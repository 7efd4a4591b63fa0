"""Tests for resolving chat events into messages and round-tripping transcripts. All chat turns are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketframe.llm.chat_format import (
    KINDS,
    resolve_messages,
    format_chats,
    render_messages,
    extract_loss_span_texts,
)
from marketframe.llm.chat_template import BRACKET_TEMPLATE, TAG_TEMPLATE, ChatTemplate
from marketframe.llm.conversation_reports import transcript_report
from tests.llm import plain_conversations as plain
from tests.llm.support import get_plan_string
from tests.support import (
    assert_same_rows,
    get_shuffle_bytes_per_task,
    get_executed_plan_nodes,
    make_df,
    collect_rows,
)

EVENTS_SCHEMA = "conv_id long, turn long, seq long, kind string, role string, text string, start long, length long"


def make_events_df(spark, events):
    return make_df(spark, [(*event, None, None)[:8] for event in events], EVENTS_SCHEMA)


def reference_replay(events):
    """Resolve messages in pure Python by applying the deduplicated events in order."""

    def sort_key(event):
        seq, kind, role, text, start, length = event[2:]
        return [
            (value is not None, value)
            for value in (seq, KINDS.index(kind), text, role, start, length)
        ]

    valid_events = {
        (*event[:5], event[5] or "", *event[6:])
        for event in events
        if event[3] in KINDS
    }
    texts, roles = defaultdict(str), defaultdict(str)
    for conv_id, turn, _, kind, role, text, start, length in sorted(
        valid_events, key=sort_key
    ):
        key, old_text = (conv_id, turn), texts[conv_id, turn]
        roles[key] = roles[key] if role is None else role
        if kind in ("message", "regenerate"):
            texts[key] = text
        elif kind == "delete" or old_text is None:
            texts[key] = None
        elif kind == "delta":
            texts[key] = old_text + text
        else:
            start = max(start or 0, 0)
            texts[key] = (
                old_text[:start]
                + text
                + ("" if length is None else old_text[start + max(length, 0) :])
            )
    return [(*key, roles[key], text) for key, text in texts.items() if text is not None]


def test_format_chats_matches_hand_computed_example(spark):
    events = [
        (1, 1, 7, "delta", None, " </s>"),
        (1, 0, 0, "message", "user", "Hi thre"),
        (1, 1, 2, "message", "assistant", ""),
        (1, 1, 3, "delta", None, "Go away"),
        (1, 0, 4, "edit", None, "e", 5, 0),
        (1, 1, 5, "regenerate", None, "He"),
        (1, 1, 6, "delta", None, "llo"),
        (1, 1, 6, "delta", None, "llo"),
        (1, 2, 8, "message", "user", "Oops"),
        (1, 2, 9, "delete", None, None),
    ]
    transcript = r"<s>[INST]Hi there[/INST][ANSWER]Hello <\/s></s>"
    assert collect_rows(format_chats(make_events_df(spark, events))) == [
        (1, 0, transcript, [{"start": 32, "length": 11}])
    ]


def test_resolve_messages_matches_reference_with_nulls_ties_and_duplicates(spark):
    choice = random.Random(1).choice
    events = [
        (
            choice([None, *range(40)]),
            choice([None, -1, 0, 1, 5000]),
            choice([None, *range(12)]),
            choice([*KINDS, "delta", "delta", "edit", "typing", None]),
            choice([None, None, "user", "assistant"]),
            choice([None, "", "a", "bc", "😀é", "long text"]),
            choice([None, -3, 0, 2, 2**40]),
            choice([None, -1, 0, 3, 2**63 - 1]),
        )
        for _ in range(2000)
    ]
    conflicting_columns = dict.fromkeys(
        ["part", "event", "events", "is_repeat", "a.b"], F.create_map()
    )
    events_df = make_events_df(spark, events + events[:300]).withColumns(
        conflicting_columns
    )
    assert_same_rows(
        resolve_messages(events_df.repartition(4)), reference_replay(events)
    )


@pytest.mark.parametrize("template", [BRACKET_TEMPLATE, TAG_TEMPLATE])
def test_transcripts_round_trip_when_text_contains_control_tokens(spark, template):
    rng = random.Random(2)
    fragments = [
        part
        for control in template.controls
        for part in (control, control[0], control[1:], control[:-1])
    ]

    def make_adversarial_text():
        return "".join(
            rng.choices(
                [*fragments, *["\\"] * 12, "\n", "😀", "$1"], k=rng.randrange(7)
            )
        )

    rows = plain.EDGE_CASE_TURNS + [
        (
            conv_id,
            turn,
            rng.choice(
                ["system", "user", "assistant", "assistant", make_adversarial_text()]
            ),
            make_adversarial_text(),
        )
        for conv_id in [None, *range(10, 300)]
        for turn in range(4)
    ]
    rendered = render_messages(
        make_df(spark, rows, plain.TURNS_SCHEMA), template, turns_per_part=2**50
    )
    parsed = rendered.select(
        "conv_id",
        "transcript",
        template.parse(F.col("transcript")),
        extract_loss_span_texts(template),
    )
    expected = plain.get_messages_by_conversation(rows)
    for conv_id, transcript, turns, loss_texts in collect_rows(parsed):
        messages = expected.pop(conv_id)
        assert [(turn["role"], turn["text"]) for turn in turns] == messages
        assert loss_texts == [text for role, text in messages if role == "assistant"]
        n_control_tokens = 1 + sum(
            2 if role in template.marks else 3 for role, _ in messages
        )
        assert sum(map(transcript.count, template.controls)) == n_control_tokens
    assert not expected


def test_ordinary_backslashes_and_brackets_are_not_escaped(spark):
    text = r"C:\temp\ [1] <b> \\ \[INS]"
    assert collect_rows(
        spark.range(1).select(BRACKET_TEMPLATE.escape(F.lit(text)))
    ) == [(text,)]


def test_long_conversation_is_split_into_parts_and_reassembled_in_report(spark):
    rows = plain.generate_conversation(1, 50)
    parts = render_messages(make_df(spark, rows, plain.TURNS_SCHEMA), turns_per_part=8)
    assert parts.count() == 7
    loss_text = "".join(text for _, _, role, text in rows if role == "assistant")
    turns_text = "".join(f"{role}\n{text}\n" for _, _, role, text in rows)
    report = transcript_report(parts).drop("formatted_chars")
    assert collect_rows(report) == [
        (1, 50, plain.sha256(turns_text), len(loss_text), plain.sha256(loss_text))
    ]
    [(full_transcript,)] = collect_rows(
        render_messages(make_df(spark, rows, plain.TURNS_SCHEMA)).select("transcript")
    )
    assert collect_rows(transcript_report(parts).select("formatted_chars")) == [
        (len(full_transcript),)
    ]


def test_huge_conversation_uses_one_balanced_shuffle_and_no_python_udfs(
    spark, many_partitions
):
    events = spark.range(200_000, numPartitions=4).selectExpr(
        *(
            "7L AS conv_id",
            "id div 2 AS turn",
            "id AS seq",
            "IF(id % 2 = 0, 'message', 'delta') AS kind",
        ),
        *("'user' AS role", "md5(string(id)) AS text", "0 AS start", "0 AS length"),
    )
    chats = format_chats(events)
    (bytes_per_task,) = get_shuffle_bytes_per_task(get_executed_plan_nodes(chats))
    assert max(bytes_per_task) < 0.3 * sum(bytes_per_task)
    assert not re.search("Python|InArrow|InPandas", get_plan_string(chats))


def test_message_id_separates_messages_in_same_turn(spark):
    events = [
        (1, 0, seq, kind, "tool", text, None, None, message_id)
        for message_id, initial_text in [(1, "b"), (2, "a"), (None, "a")]
        for seq, kind, text in [
            (0, "message", initial_text),
            (1, "delta", "!"),
            (1, "delta", "!"),
        ]
    ]
    events_df = make_df(spark, events, f"{EVENTS_SCHEMA}, message long")
    assert_same_rows(
        resolve_messages(events_df, message_id="message").select("text"),
        [("a!",), ("a!",), ("b!",)],
    )
    assert collect_rows(resolve_messages(events_df).select("text")) == [("b!",)]


def test_report_shuffles_text_only_for_long_conversations(spark, many_partitions):
    messages = spark.range(4000, numPartitions=4).selectExpr(
        *(
            "IF(id < 200, NULL, id div 100) AS conv_id",
            "IF(id < 200, id, id % 100) AS turn",
        ),
        *("'user' AS role", "sha2(string(id), 512) AS text"),
    )
    report = transcript_report(render_messages(messages, turns_per_part=100))
    checksum_shuffle_bytes, render_shuffle_bytes = map(
        sum, get_shuffle_bytes_per_task(get_executed_plan_nodes(report))
    )
    assert checksum_shuffle_bytes < 0.15 * render_shuffle_bytes
    expected = [
        (conv_id, plain.sha256("".join(f"{role}\n{text}\n" for role, text in turns)))
        for conv_id, turns in plain.get_messages_by_conversation(
            collect_rows(messages)
        ).items()
    ]
    assert_same_rows(report.select("conv_id", "turns_sha256"), expected)


def test_reassembles_message_from_many_deltas(spark):
    events = [(1, 0, seq, "delta", None, f"{seq} ") for seq in range(50_000)]
    assert collect_rows(resolve_messages(make_events_df(spark, events[::-1]))) == [
        (1, 0, "", "".join(event[5] for event in events))
    ]


def test_empty_log_produces_no_transcripts(spark):
    assert transcript_report(format_chats(make_events_df(spark, []))).isEmpty()


@pytest.mark.parametrize(
    "marks",
    [("<u>", "<u>"), ("<u>", "u>x"), ("<u>", "!"), ("<u>", "(<b>)"), ("<u>", "##")],
)
def test_rejects_template_that_allows_control_token_injection(marks):
    with pytest.raises(ValueError):
        ChatTemplate("<b>", {"user": marks}, ("<r>", "<t>", "<e>"))
