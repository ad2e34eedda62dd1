"""Convert chat logs to training text by compacting each conversation's events into final messages and rendering them.

Only built-in expressions are used. Conversations are partitioned into parts with a bounded number of turns, and
compaction and rendering share one shuffle. Only skewed parts are pre-aggregated in blocks first, so neither a very
long conversation nor a message with many events ends up in a single task.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from wattloom.operators.merge import semi_join, anti_join
from wattloom.sources.scratch import materialize

# A turn is rendered as START role SEPARATOR text END.
START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
# Escaped inside roles and texts: this template's markers and the special tokens of other common tokenizers.
CONTROL_STRINGS = (
    START,
    SEPARATOR,
    END,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)

# Event kinds that overwrite a message's text, and the kind that appends to it.
_REPLACING_KINDS = ("create", "edit", "regenerate", "delete")
_DELTA_KIND = "delta"
_PART_KEY = ("conv_id", "part")
_MESSAGE_KEY = (*_PART_KEY, "turn", "message_id")

TRAINED_ROLES = ("assistant",)
TURNS_PER_PART = 256


def format_event_log(
    events: DataFrame,
    *,
    trained_roles: Sequence[str] = TRAINED_ROLES,
    turns_per_part: int = TURNS_PER_PART,
    block_events: int = 4096,
) -> DataFrame:
    """Compact an event log (conv_id, seq, turn, message_id, kind, role, text) and render it like :func:`render_chats`.

    Messages are keyed by ``turn`` and ``message_id``, and events are applied in ``seq`` order. ``create`` and ``edit``
    set a message's text, ``regenerate`` restarts it, ``delta`` appends to it, and ``delete`` removes the message until
    one of the first three restores it. A message takes the last non-null role among its events. Compaction is
    associative, so parts with more than ``block_events`` events are pre-aggregated in blocks of that many sequence
    numbers without affecting the result.

    Null text is treated as empty, events of a null or unknown kind are ignored, and duplicate events are applied once.
    Ties on ``seq`` are broken by placing deltas last, then by text; a null ``seq`` sorts first. Null ids and turns are
    treated as ordinary key values. Other columns are ignored, and an empty log produces no rows.
    """
    event = struct(
        "seq",
        (col("kind") == _DELTA_KIND).alias("appends"),
        coalesce("text", lit("")).alias("text"),
        (col("kind") == "delete").alias("deleted"),
        "role",
    )
    valid = _with_part_number(events, turns_per_part).filter(
        col("kind").isin(_DELTA_KIND, *_REPLACING_KINDS)
    )
    valid = valid.select(*_MESSAGE_KEY, event.alias("event"))
    skewed_parts = materialize(
        valid.groupBy(*_PART_KEY).count().filter(col("count") > block_events)
    )
    blocks = _compact_events(
        semi_join(valid, skewed_parts, _PART_KEY),
        floor(col("event.seq") / block_events),
    )
    messages = _compact_events(
        anti_join(valid, skewed_parts, _PART_KEY).union(blocks).repartition(*_PART_KEY)
    )
    return _render_parts(
        messages.select(*_MESSAGE_KEY, "event.*").filter("NOT deleted"), trained_roles
    )


def _with_part_number(df: DataFrame, turns_per_part: int) -> DataFrame:
    return df.withColumn("part", floor(col("turn") / turns_per_part))


def _compact_events(events: DataFrame, *extra_keys: Column) -> DataFrame:
    """Group events by message and ``extra_keys``, and reduce each group to a single equivalent event."""
    logs = events.groupBy(*_MESSAGE_KEY, *extra_keys).agg(
        collect_set("event").alias("log")
    )
    last_reset_index = array_max(
        transform("log", lambda event, index: when(~event.appends, index))
    )
    ordered = logs.withColumn("log", sort_array("log")).withColumn(
        "reset", last_reset_index
    )
    effective_events = F.slice("log", coalesce("reset", lit(0)) + 1, size("log"))
    event = struct(
        col("log")[0].seq.alias("seq"),
        col("reset").isNull().alias("appends"),
        array_join(effective_events.text, "").alias("text"),
        effective_events[0].deleted.alias("deleted"),
        try_element_at(array_compact("log.role"), lit(-1)).alias("role"),
    )
    return ordered.select(*_MESSAGE_KEY, event.alias("event"))


def render_chats(
    messages: DataFrame,
    *,
    trained_roles: Sequence[str] = TRAINED_ROLES,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template to ``messages`` (conv_id, turn, role, text), returning (conv_id, part, text, loss_spans).

    Part p starts at turn ``p * turns_per_part``, so most conversations fit in one row, and concatenating the parts in
    order gives the full text. ``loss_spans`` (start, end) cover the message text of ``trained_roles``, excluding the
    markers. Offsets are zero-based, end-exclusive and measured in code points within the part.

    A null role or text is treated as empty, and text is never truncated. Messages that share a turn number, including
    duplicates, are all rendered, ordered by role and text. Messages with a null turn form the null part, which sorts
    first. A null conv_id is a separate conversation. Other columns are ignored, and empty input produces no rows.
    """
    return _render_parts(_with_part_number(messages, turns_per_part), trained_roles)


def _render_parts(messages: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turns = messages.select(*_PART_KEY, "turn", role, text).withColumn(
        "body", escape("text")
    )
    turns = turns.withColumn(
        "marked", concat(lit(START), escape("role"), lit(SEPARATOR), "body", lit(END))
    )
    part_window = Window.partitionBy(*_PART_KEY).orderBy("turn", "role", "text")
    end = F.sum(length("marked")).over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - len(END)
    span = struct((col("end") - length("body")).alias("start"), "end")
    rendered_turn = struct(
        "end", "marked", when(col("role").isin(*trained_roles), span).alias("span")
    )
    parts = turns.withColumn("end", end).groupBy(*_PART_KEY)
    return parts.agg(sort_array(collect_list(rendered_turn)).alias("turns")).select(
        *_PART_KEY,
        array_join("turns.marked", "").alias("text"),
        array_compact("turns.span").alias("loss_spans"),
    )


def escape(text: Column | str) -> Column:
    """Escape control strings and ``&#`` in ``text`` by replacing their first character with a numeric entity."""
    for char in _escaped_characters():
        suffixes = "|".join(
            re.escape(control[1:])
            for control in ("&#", *CONTROL_STRINGS)
            if control[0] == char
        )
        text = regexp_replace(
            text, f"{re.escape(char)}(?={suffixes})", _to_numeric_entity(char)
        )
    return text


def unescape(text: Column) -> Column:
    """Reverse :func:`escape` to restore the original text."""
    for char in reversed(_escaped_characters()):
        text = replace(text, lit(_to_numeric_entity(char)), lit(char))
    return text


def parse_turns(rendered: Column | str) -> Column:
    """Parse rendered text into an array of (role, text) turns."""

    def parse_turn(rendered_turn: Column) -> Column:
        role, text = (
            substring_index(rendered_turn, SEPARATOR, side) for side in (1, -1)
        )
        return struct(
            unescape(substring_index(role, START, -1)).alias("role"),
            unescape(text).alias("text"),
        )

    return transform(array_remove(split(rendered, re.escape(END)), ""), parse_turn)


def extract_loss_span_texts(rendered: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text covered by each of the ``loss_spans``."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substring(rendered, span.start + 1, span.end - span.start)
        ),
    )


def _escaped_characters() -> list[str]:
    return ["&", *sorted({control[0] for control in CONTROL_STRINGS})]


def _to_numeric_entity(char: str) -> str:
    return f"&#{ord(char)};"
