"""Build training transcripts from chat event logs.

A log has one row per event. `conv_id` identifies the conversation, `turn` and `message_id` order
its messages, and `seq` orders each message's events. The payload columns are `kind`, `generation`,
`role` and `text`. The event kinds are:

- `message` creates the message with a role and its initial text.
- `delta` appends streamed text, unless it belongs to a superseded generation.
- `edit` replaces the text.
- `regenerate` discards the text and starts the next generation.
- `delete` removes the message.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    isnull,
    lit,
    octet_length,
    struct,
)

from sparseatoms.llm.batches import Rows, map_rows
from sparseatoms.llm.columns import sanitize_text
from sparseatoms.plans.joins import unskewed_lookup_join, lookup_join, with_group_totals
from sparseatoms.plans.limits import shuffle_partitions
from sparseatoms.plans.lineage import checkpoint_with_size
from sparseatoms.plans.ordering import with_offsets

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Every control token starts with "<|". Escaping adds one backslash between those two characters.
CONTROL_TOKEN_PREFIX = re.compile(r"<(\\*+)\|")
ESCAPED_TOKEN_PREFIX = re.compile(r"<\\(\\*+)\|")

# Per-event overhead added to the text size when splitting oversized conversations.
EVENT_BYTES = 64

MESSAGE_KEYS = ("conv_id", "turn", "message_id")

TRANSCRIPT_SCHEMA = (
    "conv_id bigint, part bigint, is_whole boolean, text string,"
    " loss_spans array<struct<start bigint, end bigint>>"
)
DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint"
)


class Message(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    return CONTROL_TOKEN_PREFIX.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED_TOKEN_PREFIX.sub(r"<\1|", text)


def format_chats(
    events: DataFrame, loss_role: str = "assistant", part_bytes: int = 4 << 20
) -> DataFrame:
    """Replay each conversation's events and render its final messages as `text`.

    `loss_spans` holds the code point ranges of the message bodies from `loss_role`. A conversation
    produces one row with `is_whole` set, unless its log exceeds `part_bytes`. In that case it is
    split, and `part` k contains the messages whose events start in the k-th byte range of that
    size. Parts are distributed across tasks, depend only on the log, and concatenate in order to
    the full conversation.

    Events may be stored in any order. They are deduplicated by `seq` within a message, keeping the
    first by kind, role and text. Null ids, turns and sequence numbers are valid keys and sort last.
    Null texts and roles become empty strings. An unknown or null kind is a no-op, and a message
    with no opening event starts empty. Conversations with no remaining messages are dropped. Other
    columns are ignored.
    """
    events = events.select(
        *(col(name).cast("bigint") for name in (*MESSAGE_KEYS, "seq", "generation")),
        *(sanitize_text(name).alias(name) for name in ("kind", "role", "text")),
    )
    render_partition = partial(_render_conversations, loss_role=loss_role)
    return map_rows(
        _partition_events(events, part_bytes), render_partition, TRANSCRIPT_SCHEMA
    )


def fold_events(events: Iterable[dict]) -> Message | None:
    """Replay one message's ordered events and return its final state, or None if none remains."""
    role = ""
    chunks = []
    generation = 0
    exists = False
    for _, (event, *_) in groupby(events, itemgetter("seq")):
        match event["kind"]:
            case "message" | "edit":
                chunks, exists = [event["text"]], True
            case "regenerate":
                chunks = [event["text"]]
                exists = True
                generation = generation + 1
            case "delta" if event["generation"] in (None, generation):
                exists = exists or not chunks
                chunks.append(event["text"])
            case "delete":
                chunks, exists = [""], False
        role = role or event["role"]
    return Message(role, "".join(chunks)) if exists else None


def parse_transcript(text: str) -> Iterator[Message]:
    """Parse a rendered transcript back into its messages."""
    prefix, *turns = text.split(TURN_START)
    for turn in turns:
        role, newline, body = turn.partition("\n")
        if prefix or not newline or not body.endswith(TURN_END):
            raise ValueError(f"not a rendered transcript: {text[:80]!r}")
        yield Message(unquote(role), unescape(body.removesuffix(TURN_END)))


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Parse rendered transcripts again, and sum up each conversation for an audit.

    `turns_sha256` is over role, newline, text and newline of every turn. `loss_chars` and
    `loss_sha256` are of the unescaped text in the loss spans. A digest cannot be computed in
    pieces, so the parts of a divided conversation stream through one task, one at a time. Whole
    conversations are digested where they lie, and `transcripts` is read only once.
    """
    partials = map_rows(
        transcripts,
        _digest_single_part,
        f"{TRANSCRIPT_SCHEMA}, digest struct<{DIGEST_SCHEMA}>",
    )
    ordered = partials.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_rows(ordered, _digest_multipart, DIGEST_SCHEMA)


def _partition_events(events: DataFrame, part_bytes: int) -> DataFrame:
    """Assign a `part` to events of oversized conversations, then repartition and sort locally."""
    # Wrap the join keys in structs to make the joins null-safe.
    fields = (field for name in MESSAGE_KEYS for field in (isnull(name), name))
    keyed = events.withColumns(
        {"conversation": struct("conv_id"), "message": struct(*fields)}
    )
    total_bytes = F.sum(octet_length("text") + EVENT_BYTES).alias("n_bytes")
    sizes = keyed.groupBy("conversation").agg(total_bytes)
    oversized = checkpoint_with_size(
        sizes.where(col("n_bytes") > part_bytes).select("conversation")
    )
    with_part = events.withColumn("part", lit(None).cast("bigint"))
    if oversized.n_rows:
        to_split = lookup_join(keyed, oversized, ["conversation"], "left_semi")
        messages = to_split.groupBy("conversation", "message").agg(total_bytes)
        offsets = with_offsets(messages, ["message"], offset="n_bytes").frame
        parts = with_group_totals(
            offsets, ["conversation"], start="min(offset)"
        ).selectExpr("message", f"(offset - start) div {part_bytes:d} AS part")
        unsplit = lookup_join(keyed, oversized, ["conversation"], "left_anti")
        with_part = unskewed_lookup_join(to_split, parts, ["message"]).unionByName(
            unsplit, allowMissingColumns=True
        )
    sort_keys = [*MESSAGE_KEYS, "seq", "kind", "role", "text", "generation"]
    n_partitions = shuffle_partitions(events.sparkSession)
    partition_id = expr(f"int(pmod(hash(conv_id) + coalesce(part, 0), {n_partitions}))")
    partitioned = with_part.select(*events.columns, "part").repartitionById(
        n_partitions, partition_id
    )
    return partitioned.sortWithinPartitions(*map(asc_nulls_last, sort_keys))


def _render_conversations(events: Rows, loss_role: str) -> Rows:
    for (conv_id, part), group in groupby(events, itemgetter("conv_id", "part")):
        messages = (
            fold_events(rows) for _, rows in groupby(group, itemgetter(*MESSAGE_KEYS))
        )
        rendered = _render(filter(None, messages), loss_role)
        if rendered["text"]:
            yield {
                "conv_id": conv_id,
                "part": part or 0,
                "is_whole": part is None,
            } | rendered


def _render(messages: Iterable[Message], loss_role: str) -> dict:
    turns, spans, offset = [], [], 0
    for role, text in messages:
        header = f"{TURN_START}{quote(role)}\n"
        body = escape(text)
        if role == loss_role:
            spans.append((offset + len(header), offset + len(header) + len(body)))
        turns.append(header + body + TURN_END)
        offset += len(turns[-1])
    return {"text": "".join(turns), "loss_spans": spans}


def _digest_single_part(transcripts: Rows) -> Rows:
    for row in transcripts:
        conv_id = row["conv_id"]
        yield (
            {"conv_id": conv_id, "digest": _digest(conv_id, [row])}
            if row["is_whole"]
            else row
        )


def _digest_multipart(rows: Rows) -> Rows:
    for (conv_id, digest), parts in groupby(rows, itemgetter("conv_id", "digest")):
        yield digest or _digest(conv_id, parts)


def _digest(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in parse_transcript(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | counts | digests
