"""Chat formatting from an event log.

A log tells how each message came about: it starts, text is streamed in pieces, a
person edits it, or the answer is generated anew. Events are partitioned by ranges of
conversation and turn, sorted, and folded into the final messages while they stream
through a task. A long conversation is spread over several tasks, and a task holds one
message at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks around each turn.
START, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts are learned.
LEARNED = "assistant"

#: Kinds of events. ``start`` opens a message and names its role; ``delta`` appends to
#: its text; ``edit`` replaces the text; ``regenerate`` drops it, and new pieces follow.
KINDS = ("start", "delta", "edit", "regenerate")

_MARK, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*)" + re.escape(END) + "\n", re.DOTALL)


def escape(text: str) -> str:
    """The text without any ``<|``: each gets a backslash more than it has."""
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A marked turn, and from where to where in it the loss applies."""
    head = f"{START}{escape(role.replace('%', '%25').replace(chr(10), '%0A'))}\n"
    body = escape(text)
    span = (len(head), len(head) + len(body)) if role == LEARNED else (0, 0)
    return f"{head}{body}{END}\n", *span


def parse(turn: str) -> tuple[str, str]:
    """Role and text of a marked turn, as they were before rendering."""
    role, text = _TURN.fullmatch(turn).groups()
    return unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text)


def format_conversations(events: DataFrame) -> DataFrame:
    """The formatted turns of all conversations, in order within each.

    ``events`` has ``conv_id``, ``turn``, ``seq`` (order within a turn), ``kind``,
    ``role`` and ``text``. Returns ``conv_id``, ``turn``, ``seq`` (of the message's
    start), ``formatted``, ``loss_start`` and ``loss_end``; the formatted turns in a
    row are the conversation. Null roles and texts are empty. Several messages may
    start in one turn. Events before a turn's first start open a message of their own;
    an unknown kind fails. An empty log gives an empty result.
    """
    schema = "conv_id long, turn long, seq long, formatted string, loss_start int, loss_end int"
    names = [x.split()[0] for x in schema.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32()]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, role, pieces = None, "", []
        for batch in batches:
            done = []
            for conv, turn, seq, kind, who, text in zip(*(c.to_pylist() for c in batch.columns)):
                if kind == "start" or key is None or key[:2] != (conv, turn):
                    if key is not None:
                        done.append((*key, *render(role, "".join(pieces))))
                    key, role, pieces = (conv, turn, seq), who or "", []
                if kind not in KINDS:
                    raise ValueError(f"unknown kind of event: {kind}")
                if kind in ("edit", "regenerate"):
                    pieces = []
                if kind != "regenerate":
                    pieces.append(text or "")
            yield from _batches(done)
        if key is not None:
            yield from _batches([(*key, *render(role, "".join(pieces)))])

    def _batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    columns = [F.col(c).cast("long").alias(c) for c in ("conv_id", "turn", "seq")]
    return (
        events.select(*columns, "kind", "role", "text")
        .repartitionByRange("conv_id", "turn")
        .sortWithinPartitions("conv_id", "turn", "seq")
        .mapInArrow(fold, schema)
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation says, read back from its turns.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, line feed, text and
    line feed of each turn), ``loss_chars``, ``loss_sha256`` (over all text under the
    loss mask) and ``formatted_chars``. Turns stream through a task, which keeps two
    running digests and never a conversation.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [x.split()[0] for x in schema.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list | None = None
        close = lambda s: (s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5])
        rows = []
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))
            for conv, formatted, start, end in zip(*columns):
                if state is None or state[0] != conv:
                    if state is not None:
                        rows.append(close(state))
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = parse(formatted)
                learned = unescape(formatted[start:end])
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += len(formatted)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                rows = []
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(close(state), types)], names=names)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "seq").mapInArrow(digest, schema)
