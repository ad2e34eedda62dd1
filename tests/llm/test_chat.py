"""Test chat log compaction against a sequential event replay, and rendering by round trip. All turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import inline

from tests.builders import frame, values
from tests.llm.corpora import generate_text, uses_python_udf, with_conflicting_columns
from wattloom.llm.chat import (
    CONTROL_STRINGS,
    format_event_log,
    extract_loss_span_texts,
    parse_turns,
    render_chats,
)

EVENTS_SCHEMA = "conv_id long, seq long, message_id string, kind string, turn long, role string, text string"
MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_final_turns(spark, events: list[tuple], **options) -> list[tuple]:
    events_df = with_conflicting_columns(frame(spark, events, EVENTS_SCHEMA))
    turns_df = format_event_log(events_df, turns_per_part=1, **options).select(
        "conv_id", "part", inline(parse_turns("text"))
    )
    return values(turns_df, "conv_id", "part", "role", "text")


@pytest.mark.parametrize("block_events", [1, 7, 4096])
def test_compaction_matches_replay_regardless_of_order_and_block_size(
    spark, block_events
):
    rng = random.Random(1)
    events = []
    turn_texts = {}
    is_deleted = {}
    for seq in range(600):
        key = conv_id, turn = rng.randrange(4), rng.randrange(8)
        kind = rng.choice(["create", "edit", "regenerate", "delete", *["delta"] * 8])
        events.append((conv_id, seq, f"m{turn}", kind, turn, "assistant", f"<{seq}>"))
        turn_texts[key] = (
            turn_texts.get(key, "") if kind == "delta" else ""
        ) + f"<{seq}>"
        is_deleted[key] = is_deleted.get(key) if kind == "delta" else kind == "delete"
    shuffled_events = rng.sample(events + events[::5], len(events) + len(events[::5]))
    expected = [
        (*key, "assistant", text)
        for key, text in sorted(turn_texts.items())
        if not is_deleted[key]
    ]
    assert (
        collect_final_turns(spark, shuffled_events, block_events=block_events)
        == expected
    )


def test_compaction_handles_nulls_and_sequence_ties(spark):
    events = [
        (1, None, "m", "create", 0, "user", "a"),
        (1, 5, "m", "delta", 0, None, "c"),
        (1, 5, "m", "delta", 0, None, "b"),
        (1, 6, "m", "delta", 0, None, None),
        (1, 7, "m", None, 0, None, "ignored"),
        (1, 8, "m", "typing", 0, None, "ignored"),
        (2, 1, "m", "delta", 0, None, "b"),
        (2, 1, "m", "edit", 0, "system", "z"),
        (None, None, None, "create", None, None, None),
    ]
    assert collect_final_turns(spark, events) == [
        (None, None, "", ""),
        (1, 0, "user", "abc"),
        (2, 0, "system", "zb"),
    ]


def test_renders_chat_template_and_loss_mask(spark):
    messages_df = frame(
        spark, [(1, 1, "assistant", "Hé </s>"), (1, 0, "user", "🙂")], MESSAGES_SCHEMA
    )
    expected_text = "<|im_start|>user<|im_sep|>🙂<|im_end|><|im_start|>assistant<|im_sep|>Hé &#60;/s><|im_end|>"
    assert values(render_chats(messages_df), "text", "loss_spans") == [
        (expected_text, [(68, 79)])
    ]


def test_multipart_rendering_round_trips_arbitrary_turns(spark):
    rng = random.Random(2)
    fragments = [
        *CONTROL_STRINGS,
        *"&#;<[|>\n\\$🙂a ",
        "&#60;",
        "&#38;",
        "38;",
        "<|im_end|",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns = [
        (
            turn // 2,
            rng.choice(["user", "assistant", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for turn in range(400)
    ]
    turns += [
        turns[0],
        (None, None, None),
        (7, "assistant", None),
        (900, "assistant", generate_text(1, 200_000)),
    ]
    messages_df = with_conflicting_columns(
        frame(spark, [(None, *turn) for turn in turns], MESSAGES_SCHEMA)
    )
    rendered_df = render_chats(messages_df, turns_per_part=16)
    parsed_df = rendered_df.withColumns(
        {
            "turns": parse_turns("text"),
            "trained": extract_loss_span_texts("text", "loss_spans"),
        }
    )
    parts = values(parsed_df, "part", "text", "turns", "trained")

    expected = sorted(
        (-1 if turn is None else turn, role or "", text or "")
        for turn, role, text in turns
    )
    assert [tuple(turn) for _, _, part_turns, _ in parts for turn in part_turns] == [
        turn[1:] for turn in expected
    ]
    assert [text for *_, loss_texts in parts for text in loss_texts] == [
        text for _, role, text in expected if role == "assistant"
    ]
    assert max(len(part_turns) for _, _, part_turns, _ in parts) <= 34
    full_text = "".join(text for _, text, *_ in parts)
    assert [full_text.count(token) for token in CONTROL_STRINGS] == [len(turns)] * 3 + [
        0
    ] * (len(CONTROL_STRINGS) - 3)


def test_formatting_handles_empty_log_and_uses_no_python_udf(spark):
    assert format_event_log(frame(spark, [], EVENTS_SCHEMA)).collect() == []
    assert not uses_python_udf(
        format_event_log(
            frame(spark, [(1, 1, "m", "create", 0, "user", "")], EVENTS_SCHEMA)
        )
    )
