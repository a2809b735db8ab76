"""Rebuild chat transcripts for training from an event log.

The log is partitioned by conversation and sorted, then each message's events are replayed in a streaming pass. Events
follow ``EVENTS_SCHEMA``. Messages are keyed and ordered by ``conv_id``, ``turn`` and ``message_id``; ``seq`` orders
the events within a message. The event kinds are:

``message``, ``edit``
    Replace the text, and also the role if the event has one.
``regenerate``
    As above, but also start a new ``attempt``. Subsequent events from earlier attempts are ignored.
``delta``
    Append the event's text.
``delete``
    Delete the message. A later ``message``, ``edit`` or ``regenerate`` event restores it.

Other kinds are ignored, and duplicate events are applied once. Ties on ``seq`` are broken by the remaining columns.
Null keys are valid and sort first. A null role or text is treated as empty, and a null attempt as 0.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tillmart.llm.arrays import iter_record_batches
from tillmart.llm.chat_template import ChatTemplate
from tillmart.llm.columns import ddl_to_arrow_schema
from tillmart.operators.frames import join_null_safe
from tillmart.sources.workspace import materialize

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, attempt long, kind string, role string, text string"
MESSAGES_SCHEMA = "conv_id long, turn long, message_id long, role string, text string"
TRANSCRIPTS_SCHEMA = "conv_id long, section long, part long, n_turns long, text string, loss_spans array<struct<start: int, stop: int>>"
DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

# Conversations are partitioned into sections of this many turns, so that very long ones do not cause skew.
SECTION_TURNS = 1024
PART_CHARS = 2**20
DEFAULT_TEMPLATE = ChatTemplate()


def resolve_final_messages(events: DataFrame) -> DataFrame:
    """Replay all events and return the final messages as ``MESSAGES_SCHEMA`` rows."""
    return _map_partitions(
        _partition_and_sort_events(events), _replay_events, MESSAGES_SCHEMA
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    learner: str = "assistant",
    part_chars=PART_CHARS,
) -> DataFrame:
    """Render the final messages as ``TRANSCRIPTS_SCHEMA`` rows.

    ``loss_spans`` holds the code point ranges written by the ``learner`` role. A conversation usually produces one
    row. Very long ones are split across rows ordered by ``section`` and ``part``; a row ends after the turn that
    brings its length to at least ``part_chars``. Conversations without messages produce no rows.
    """
    render = partial(
        _render_transcripts, template=template, learner=learner, part_chars=part_chars
    )
    return _map_partitions(
        _partition_and_sort_events(events),
        lambda log: render(_replay_events(log)),
        TRANSCRIPTS_SCHEMA,
    )


def compute_transcript_digests(
    transcripts: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse each conversation's text and loss spans into a ``DIGESTS_SCHEMA`` row, for auditing an export.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. The loss columns cover the
    unescaped text within the spans. Hashing is sequential, so one task streams all rows of a conversation.
    """
    sorted_df = transcripts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return _map_partitions(
        sorted_df.select("conv_id", "text", "loss_spans"),
        partial(_digest, template=template),
        DIGESTS_SCHEMA,
    )


def audit_formatting(
    events: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format the log and return its transcript digests, without materializing or shuffling all transcripts.

    The result matches ``compute_transcript_digests``. Single-section conversations are hashed in the task that
    renders them, so only multi-section transcripts are shuffled.
    """
    sections = _with_section(events).select("conv_id", "section").distinct()
    long_conv_ids = materialize(
        sections.groupBy("conv_id").count().where("count > 1").drop("count"),
        "long-conversations",
    )

    def digest_within_partitions(log: DataFrame) -> DataFrame:
        return _map_partitions(
            format_conversations(log, template),
            partial(_digest, template=template),
            DIGESTS_SCHEMA,
        )

    if long_conv_ids.isEmpty():
        return digest_within_partitions(events)
    short_conv_events, long_conv_events = (
        join_null_safe(_with_section(events), long_conv_ids, ["conv_id"], how)
        for how in ("anti", "semi")
    )
    return digest_within_partitions(short_conv_events).union(
        compute_transcript_digests(
            format_conversations(long_conv_events, template), template
        )
    )


def _with_section(events: DataFrame) -> DataFrame:
    typed_events = events.select(
        *(
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(EVENTS_SCHEMA)
        )
    )
    return typed_events.withColumn("section", expr(f"turn div {SECTION_TURNS}"))


def _partition_and_sort_events(events: DataFrame) -> DataFrame:
    return (
        _with_section(events)
        .repartition("conv_id", "section")
        .sortWithinPartitions(*StructType.fromDDL(EVENTS_SCHEMA).names)
    )


def _map_partitions(df: DataFrame, transform, ddl: str) -> DataFrame:
    """Apply the generator function ``transform`` to the rows of each partition."""
    schema = ddl_to_arrow_schema(ddl)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return iter_record_batches(
            transform(row for batch in batches for row in batch.to_pylist()),
            schema,
            "text",
        )

    return df.mapInArrow(transform_batches, ddl)


def _replay_events(log: Iterable[dict]) -> Iterator[dict]:
    for _, events in groupby(log, itemgetter("conv_id", "turn", "message_id")):
        role, chunks, attempt, deleted = "", [], 0, False
        for event, _ in groupby(events):
            kind = event["kind"] if (event["attempt"] or 0) >= attempt else None
            if kind in ("message", "edit", "regenerate"):
                role = event["role"] or role
                chunks = [event["text"] or ""]
                deleted = False
                attempt = event["attempt"] or 0
            elif kind == "delta":
                role = role or event["role"] or ""
                chunks.append(event["text"] or "")
            elif kind == "delete":
                deleted = True
        if chunks and not deleted:
            yield event | {"role": role, "text": "".join(chunks)}


def _render_transcripts(
    messages: Iterable[dict], template: ChatTemplate, learner: str, part_chars: int
) -> Iterator[dict]:
    for (conv_id, section), turns in groupby(
        messages, itemgetter("conv_id", "section")
    ):
        parts = iter(partial(_render_part, turns, template, learner, part_chars), None)
        for part_index, part in enumerate(parts):
            yield {"conv_id": conv_id, "section": section, "part": part_index, **part}


def _render_part(
    turns: Iterator[dict], template: ChatTemplate, learner: str, part_chars: int
) -> dict | None:
    rendered, spans, length = [], [], 0
    for turn in turns:
        prefix, text, suffix = template.render(turn["role"], turn["text"])
        if turn["role"] == learner:
            spans.append((length + len(prefix), length + len(prefix) + len(text)))
        rendered.append(prefix + text + suffix)
        length += len(rendered[-1])
        if length >= part_chars:
            break
    return (
        {"n_turns": len(rendered), "text": "".join(rendered), "loss_spans": spans}
        if rendered
        else None
    )


def _digest(transcripts: Iterable[dict], template: ChatTemplate) -> Iterator[dict]:
    for conv_id, parts in groupby(transcripts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in parts:
            counts["formatted_chars"] += len(part["text"])
            for role, text in template.parse(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                counts["n_turns"] += 1
            for span in part["loss_spans"]:
                loss_text = template.unescape(
                    part["text"][span["start"] : span["stop"]]
                )
                loss_hash.update(loss_text.encode())
                counts["loss_chars"] += len(loss_text)
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }
