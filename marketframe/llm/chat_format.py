"""Convert chat event logs into training transcripts, using only built-in Spark functions.

A log has one row per event, with the columns `conv_id`, `turn`, `seq` (sequence number), `kind`,
`role` and `text`, plus `start` and `length` for edits. The event kinds are:

    message     starts the turn and sets its role and initial text
    delta       appends streamed text
    edit        replaces `length` code points from the zero-based `start`; null means all of them
    regenerate  replaces the accumulated text with the event's text
    delete      deletes the turn until a later message or regenerate event restores it

The log is shuffled once, by conversation and part. Sorting, reducing and rendering reuse that partitioning.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.numbers import truncating_divide
from marketframe.llm.chat_template import BRACKET_TEMPLATE, ChatTemplate
from marketframe.llm.frames import let

# Listed in tie-break order for events with the same sequence number.
MESSAGE, REGENERATE, DELTA, EDIT, DELETE = KINDS = (
    "message",
    "regenerate",
    "delta",
    "edit",
    "delete",
)

TURNS_PER_PART = 1024


def format_chats(
    events: DataFrame,
    template: ChatTemplate = BRACKET_TEMPLATE,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
    message_id: str | None = None,
) -> DataFrame:
    """Build transcripts from a log, combining `resolve_messages` and `render_messages` in a single shuffle."""
    return _render_transcripts(
        _reduce_events(_with_part_number(events, turns_per_part), message_id),
        template,
        trained_roles,
    )


def resolve_messages(
    events: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    message_id: str | None = None,
) -> DataFrame:
    """Replay the events and return the final `conv_id`, `turn`, `role` and `text` of each turn.

    Events are deduplicated and applied in `seq` order, nulls first, regardless of log order. Ties are
    broken by the order of `KINDS` and then by text. The last non-null role is used, and a turn with
    no `message` event starts from an empty string. Out-of-range edits are clamped to the bounds of
    the text. If several messages share a turn, such as the results of parallel tool calls,
    `message_id` names the column that identifies them, and each gets its own row.

    A null text or role is treated as empty. Events with a null or unknown kind are ignored. Null `conv_id`
    values form one conversation, and null `turn` values one turn. Text is never truncated, other columns
    are ignored, and an empty log returns no rows.
    """
    return _reduce_events(_with_part_number(events, turns_per_part), message_id).drop(
        "part"
    )


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = BRACKET_TEMPLATE,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render one `transcript` per `conv_id` and `part` from rows of `conv_id`, `turn`, `role` and `text`.

    A part covers `turns_per_part` consecutive turn numbers, so a very long conversation is split across
    rows and tasks. `loss_spans` holds the zero-based `start` and the `length`, in code points, of each
    message from a role in `trained_roles`. `template.parse` recovers the turns from a transcript.

    Null turns sort first, and ties are broken by role and then text. Rows are not deduplicated. A null
    text or role is treated as empty, and null `conv_id` values form one conversation. Text is never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    return _render_transcripts(
        _with_part_number(messages, turns_per_part), template, trained_roles
    )


def extract_loss_span_texts(template: ChatTemplate = BRACKET_TEMPLATE) -> Column:
    """Return the unescaped text of each of a transcript's `loss_spans`."""
    transcript = F.col("transcript")
    return F.transform(
        "loss_spans",
        lambda span: template.unescape(
            transcript.substr(span["start"] + 1, span["length"])
        ),
    )


def part_number(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the part number of a row's `turn`. Input partitioned by `conv_id` and this value is not reshuffled."""
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    return F.greatest(truncating_divide("turn", turns_per_part), F.lit(0))


def _with_part_number(df: DataFrame, turns_per_part: int) -> DataFrame:
    return df.withColumn("part", part_number(turns_per_part))


def _reduce_events(events: DataFrame, message_id: str | None) -> DataFrame:
    event = F.struct(
        "seq",
        F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("precedence"),
        F.coalesce("text", F.lit("")).alias("text"),
        *("kind", "role", "start", "length"),
    )
    message_key = F.col(message_id) if message_id else F.lit(0)
    dedup_key = F.struct("turn", "message", "event")
    previous_key = F.lag(dedup_key).over(
        Window.partitionBy("conv_id", "part").orderBy("turn", "message", "event")
    )
    last_role = F.try_element_at(F.array_compact("events.role"), F.lit(-1))
    return (
        events.filter(F.col("kind").isin(*KINDS))
        .select(
            "conv_id",
            "part",
            "turn",
            message_key.alias("message"),
            event.alias("event"),
        )
        .withColumn("is_repeat", dedup_key.eqNullSafe(previous_key))
        .filter(~F.col("is_repeat"))
        .groupBy("conv_id", "part", "turn", "message")
        .agg(F.sort_array(F.collect_list("event")).alias("events"))
        .withColumn("role", F.coalesce(last_role, F.lit("")))
        # Drop deleted turns with explode; a filter would replay each turn's events twice.
        .select(
            "conv_id",
            "part",
            "turn",
            "role",
            F.explode(F.array_compact(F.array(_resolve_text()))).alias("text"),
        )
    )


def _resolve_text() -> Column:
    """Return a turn's final text after applying its sorted `events`, or null if the turn is deleted.

    Each run of deltas is concatenated in one operation to avoid a cost quadratic in the number of deltas.
    """
    events = F.col("events")
    boundaries = F.filter(
        F.sequence(F.lit(0), F.size(events)),
        lambda i: ~F.get(events, i)["kind"].eqNullSafe(DELTA),
    )

    def concat_deltas(start: Column, end: Column) -> Column:
        return F.array_join(F.slice(events, start + 1, end - start)["text"], "")

    def replay_events(boundaries: Column) -> Column:
        runs = F.arrays_zip(
            F.slice(boundaries, 1, F.size(boundaries) - 1),
            F.slice(boundaries, 2, F.size(boundaries)),
        )
        return F.aggregate(
            runs,
            concat_deltas(F.lit(0), boundaries[0]),
            lambda text, run: F.concat(
                _apply_event(text, events[run["0"]]),
                concat_deltas(run["0"] + 1, run["1"]),
            ),
        )

    return let(boundaries, replay_events)


def _apply_event(text: Column, event: Column) -> Column:
    text_length = F.length(text)

    def clamp(value: Column, default: Column) -> Column:
        return F.least(
            F.greatest(F.coalesce(value, default), F.lit(0)), F.zeroifnull(text_length)
        ).cast("int")

    start = clamp(event["start"], F.lit(0))
    length = clamp(event["length"], text_length)
    edited = F.overlay(text, event["text"], start + 1, length)
    return F.when(event["kind"] == EDIT, edited).when(
        event["kind"] != DELETE, event["text"]
    )


def _render_transcripts(
    messages: DataFrame, template: ChatTemplate, trained_roles: Collection[str]
) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    preceding_length = F.sum(F.length("piece")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = len(template.begin) + F.zeroifnull(preceding_length) + F.length("before")
    rendered_turn = F.struct(
        F.struct(start.cast("int").alias("start"), "length").alias("span"),
        F.col("role").isin(list(trained_roles)).alias("is_trained"),
        F.col("piece").alias("text"),
    )
    return (
        messages.select("conv_id", "part", "turn", role, text)
        .withColumns(
            {
                "before": template.before(F.col("role")),
                "escaped": template.escape(F.col("text")),
            }
        )
        .withColumn("length", F.length("escaped"))
        .withColumn(
            "piece", F.concat("before", "escaped", template.after(F.col("role")))
        )
        .withColumn("piece", rendered_turn)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
        .select(
            "conv_id",
            "part",
            F.concat_ws("", F.lit(template.begin), "pieces.text").alias("transcript"),
            F.filter("pieces", lambda turn: turn["is_trained"])["span"].alias(
                "loss_spans"
            ),
        )
    )
