"""Chat transcripts as training text with a loss flag per segment.

A template declares the markers, the allowed order of roles and the roles
whose text is learned. A finite-state machine walks the turns, checks their
order and emits text segments. Markers all begin with ``<|``; inside a text
that pair is broken by a backslash, which reading back removes again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

_BATCH_ROWS = 4096
_SEGMENTS = "conv_id long, position long, text string, loss boolean, in_order boolean"
_SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
            "formatted_chars long, in_order boolean")


@dataclass(frozen=True)
class ChatTemplate:
    """Markers around a turn, learned roles, and which role may follow which."""

    opening: str = "<|{role}|>\n"
    closing: str = "<|end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })


DEFAULT_TEMPLATE = ChatTemplate()


def escape(text: str) -> str:
    """The text without ``<|``: every run of backslashes between the two grows by one."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_name(role: str) -> str:
    """The role as it stands in a marker, where ``|`` would end it."""
    return role.replace("\\", "\\\\").replace("|", "\\p")


def _role_of(name: str) -> str:
    return re.sub(r"\\(.)", lambda m: "|" if m[1] == "p" else m[1], name, flags=re.DOTALL)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [column.split() for column in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kinds[kind]) for values, (_, kind) in zip(columns, fields)],
        names=[name for name, _ in fields])


def format_conversations(conversations: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Text segments of every conversation.

    Returns three rows per turn (opening marker, text, closing marker) with
    conv_id, position (from 0), text, loss (whether the segment is learned)
    and in_order (whether the template lets this role follow the one before).
    Joined in order, a conversation's segments are its training text.

    Null roles and texts count as empty. Turns out of order are formatted all
    the same and flagged. Rows with equal turns are ordered by role and text,
    repeated rows stay repeated, and rows without a conv_id form one
    conversation. Other columns are ignored. Rows stream through, so a
    conversation of any length needs no more memory than a batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, state, rows = object(), 0, "", []
        for batch in batches:
            for conv, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                role, text = role or "", text or ""
                if conv != current:
                    current, position, state = conv, 0, ""
                in_order = role in template.follows.get(state, ())
                segments = (template.opening.format(role=_role_name(role)), escape(text), template.closing)
                for k, segment in enumerate(segments):
                    rows.append((conv, position + k, segment, k == 1 and role in template.learned, in_order))
                position, state = position + 3, role
                if len(rows) >= _BATCH_ROWS:
                    yield _batch(rows, _SEGMENTS)
                    rows = []
        yield _batch(rows, _SEGMENTS)

    return (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(run, _SEGMENTS))


def read_back(segments: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Parse formatted conversations again and summarise what they hold.

    Returns one row per conversation: conv_id, n_turns, turns_sha256 (over
    role, line feed, text, line feed of every turn), loss_chars and
    loss_sha256 (over all learned text, escapes removed), formatted_chars and
    in_order (whether every turn was). Digests are updated segment by
    segment, so no conversation is held whole. A segment that doesn't
    complete a turn raises an error.
    """
    before, _, after = template.opening.partition("{role}")
    turn = re.compile(f"{re.escape(before)}(.*?){re.escape(after)}(.*){re.escape(template.closing)}", re.DOTALL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, n_turns, buffered = object(), [], 0, ""
        turns = learned = hashlib.sha256()
        loss_chars = formatted_chars = 0
        all_in_order = True

        def finish() -> None:
            if buffered:
                raise ValueError(f"conversation {current} ends inside a turn")
            if n_turns:
                rows.append((current, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(),
                             formatted_chars, all_in_order))

        for batch in batches:
            for conv, text, loss, in_order in zip(*(column.to_pylist() for column in batch.columns)):
                if conv != current:
                    finish()
                    current, n_turns, loss_chars, formatted_chars, all_in_order = conv, 0, 0, 0, True
                    turns, learned = hashlib.sha256(), hashlib.sha256()
                buffered += text
                formatted_chars += len(text)
                all_in_order &= in_order
                if loss:
                    plain = unescape(text)
                    loss_chars += len(plain)
                    learned.update(plain.encode())
                if text == template.closing:
                    name, said = turn.fullmatch(buffered).groups()
                    turns.update(f"{_role_of(name)}\n{unescape(said)}\n".encode())
                    n_turns, buffered = n_turns + 1, ""
            if len(rows) >= _BATCH_ROWS:
                yield _batch(rows, _SUMMARY)
                rows.clear()
        finish()
        yield _batch(rows, _SUMMARY)

    return (segments.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .select("conv_id", "text", "loss", "in_order").mapInArrow(run, _SUMMARY))
