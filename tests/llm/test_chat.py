"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tests.llm.support import create_df
from tillmart.llm.chat import (
    EVENTS_SCHEMA,
    audit_formatting,
    resolve_final_messages,
    format_conversations,
    compute_transcript_digests,
)
from tillmart.llm.chat_template import ChatTemplate

ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        ["<turn>", "</turn>\n", "<text>", "\\", "<", "/turn>", "\n", "a", "🙂"]
    )
).map("".join)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY), max_size=4
    )
)
def test_escaping_prevents_turn_injection(turns):
    template = ChatTemplate()
    formatted = "".join("".join(template.render(*turn)) for turn in turns)
    assert list(template.parse(formatted)) == turns
    assert all(
        formatted.count(control_token) == len(turns)
        for control_token in template.controls
    )


@pytest.mark.parametrize("closing", ["", "<turn>", "<turn>x", "a<b", "\\x"])
def test_rejects_ambiguous_template(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)


def test_resolves_events_to_final_messages(spark):
    stale_event = (0, "delta", None, "x")
    unknown_events = [(0, "rating", None, "5"), (0, None, None, "?")]
    histories = [
        [(0, "message", "user", "Helo"), (0, "edit", None, "Hello")],
        [
            (0, "message", "assistant", "B"),
            (1, "regenerate", None, ""),
            stale_event,
            (1, "delta", None, "Hi"),
        ],
        [
            (0, "message", "user", "oops"),
            (0, "delete", None, None),
            (0, "delta", None, "late"),
        ],
        [
            (None, "delta", "assistant", "ha"),
            (None, "delta", None, "ha"),
            *unknown_events,
        ],
        [(0, "delete", None, None), (0, "message", None, None)],
    ]
    events = [
        (1, turn, 0, seq, *event)
        for turn, history in enumerate(histories)
        for seq, event in enumerate(history)
    ]
    events = 2 * [
        *events,
        *((None, None, None, None, None, "delta", None, text) for text in "ba"),
    ]
    random.Random(0).shuffle(events)
    messages_df = resolve_final_messages(
        create_df(spark, events, EVENTS_SCHEMA).withColumn("section", lit("mine"))
    )
    assert [
        (row.turn, row.role, row.text) for row in messages_df.orderBy("turn").collect()
    ] == [
        (None, "", "ab"),
        (0, "user", "Hello"),
        (1, "assistant", "Hi"),
        (3, "assistant", "haha"),
        (4, "", ""),
    ]


def test_loss_spans_cover_only_assistant_text(spark):
    events = [
        (1, 0, 0, 0, 0, "message", "user", "🙂</turn>"),
        (1, 1, 0, 0, 0, "message", "assistant", "a\\b"),
    ]
    (row,) = format_conversations(create_df(spark, events, EVENTS_SCHEMA)).collect()
    assert (
        row.text
        == "<turn>user<text>🙂<\\/turn></turn>\n<turn>assistant<text>a\\\\b</turn>\n"
    )
    assert [row.text[span.start : span.stop] for span in row.loss_spans] == ["a\\\\b"]


def test_splits_long_conversation_without_data_loss(spark):
    turns = [
        ("assistant" if turn % 2 else "user", f"<text>{turn}\\") for turn in range(3000)
    ]
    events = [
        (7, turn - 1500, 0, 0, 0, "message", *message)
        for turn, message in enumerate(turns)
    ]
    transcripts_df = format_conversations(
        create_df(spark, events, EVENTS_SCHEMA), part_chars=5000
    )
    assert transcripts_df.agg(F.max(length("text"))).first()[0] < 5100
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for _, text in turns[1::2])
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (full_text, assistant_text)
    ]
    (row,) = compute_transcript_digests(transcripts_df).collect()
    assert row[:5] == (7, 3000, digests[0], len(assistant_text), digests[1])


@pytest.mark.parametrize(
    "turns", [[0, 1, 2], [None, 0, 5000, -5000]], ids=["one section", "several"]
)
def test_audit_matches_transcript_digests(spark, turns):
    turn_keys = [(conv_id, turn) for conv_id in (None, 1) for turn in turns] + [
        (2, 0),
        (2, 1),
        (3, 9000),
    ]
    events_df = create_df(
        spark,
        [(*key, 0, 0, 0, "message", "assistant", f"</turn>{key}") for key in turn_keys],
        EVENTS_SCHEMA,
    )
    audit_rows = audit_formatting(
        events_df.withColumn("section", lit("mine"))
    ).collect()
    assert len(audit_rows) == 4 and set(audit_rows) == set(
        compute_transcript_digests(format_conversations(events_df)).collect()
    )


def test_handles_empty_event_log(spark):
    assert audit_formatting(create_df(spark, [], EVENTS_SCHEMA)).isEmpty()
    assert compute_transcript_digests(
        format_conversations(create_df(spark, [], EVENTS_SCHEMA))
    ).isEmpty()
