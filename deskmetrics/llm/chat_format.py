"""Conversations as training text: who may speak when, and what is learned.

A ``Template`` declares the control strings, which roles may follow which, and
whose words count towards the loss. A small state machine reads the turns of each
conversation in order and emits the text in segments, each with its loss flag.
Turns are streamed: a task never holds more than a batch of them, however long a
conversation is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.tables import map_rows

# A control string opens with "<|"; texts never do so once a backslash is put in.
_OPENS_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED_CONTROL = re.compile(r"<\\(\\*)\|")


@dataclass(frozen=True)
class Template:
    """``start``, the role and a line end open a turn; ``end`` and a line end close
    it. Both strings begin with ``<|``. ``follows`` names the roles that may speak
    after each role, and under ``""`` those that may begin. The loss covers the
    texts of the ``learned`` roles, without any control strings."""

    start: str
    end: str
    follows: Mapping[str, frozenset[str]]
    learned: frozenset[str]


CHATML = Template(
    start="<|im_start|>",
    end="<|im_end|>",
    follows={
        "": frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    },
    learned=frozenset({"assistant"}),
)


def escape(text: str) -> str:
    return _OPENS_CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED_CONTROL.sub(r"<\1|", text)


def _write_role(role: str) -> str:
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def _read_role(written: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], written))


def format_conversations(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """The training text of all conversations, a row per segment: ``conv_id``,
    ``segment`` (from 0), ``text``, ``loss`` and ``in_order``, which is false for
    the segments of a turn whose role may not follow the one before it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by ``turn``, ties by role and text, NULLs first.
    A NULL role or text is empty, a NULL ``conv_id`` is a conversation of its own,
    and repeated rows are turns of their own. Every turn is written, also one out
    of order. Control strings inside texts are escaped; ``read_back`` undoes it. An
    empty table gives an empty one.
    """

    def machine(rows: Iterator[tuple]) -> Iterator[tuple]:
        conversation, state, segment = object(), "", 0
        for conv_id, role, text in rows:
            if conv_id != conversation:
                conversation, state, segment = conv_id, "", 0
            in_order = role in template.follows.get(state, ())
            state = role
            for part, loss in (
                (f"{template.start}{_write_role(role)}\n", False),
                (escape(text), role in template.learned),
                (f"{template.end}\n", False),
            ):
                yield conv_id, segment, part, loss, in_order
                segment += 1

    ordered = (
        turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    )
    return map_rows(
        ordered, machine, conv_id=pa.int64(), segment=pa.int64(), text=pa.string(), loss=pa.bool_(), in_order=pa.bool_()
    )


def read_back(segments: DataFrame, template: Template = CHATML) -> DataFrame:
    """The turns that formatted conversations hold, read from their text alone:
    ``conv_id``, ``turn`` (from 0), ``role``, ``text``, ``learned`` (the part of the
    text under the loss, NULL if there is none) and ``formatted_chars``.

    The turns of a conversation stand together and in order in one partition.
    """
    end = f"{template.end}\n"

    def reader(rows: Iterator[tuple]) -> Iterator[tuple]:
        conversation, turn, written, marked = object(), 0, "", []
        for conv_id, text, loss in rows:
            if conv_id != conversation:
                conversation, turn, written, marked = conv_id, 0, "", []
            if loss:
                marked.append(text)
            written += text
            while (at := written.find(end)) >= 0:
                role, _, body = written[len(template.start) : at].partition("\n")
                learned = unescape("".join(marked)) if marked else None
                yield conv_id, turn, _read_role(role), unescape(body), learned, at + len(end)
                written, marked, turn = written[at + len(end) :], [], turn + 1

    ordered = (
        segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment").select("conv_id", "text", "loss")
    )
    return map_rows(
        ordered,
        reader,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
        learned=pa.string(),
        formatted_chars=pa.int64(),
    )
