"""Format conversations with a chat template and locate every turn in the result.

The template is a black box: a function from a list of (role, text) turns to a
string.  Rendering one turn more at a time and comparing each output with the
one before shows where the new turn lies.  If an earlier output is not a prefix
of the next, the template rewrites history and the conversation is marked so.
Rendering the new turn with two one-letter texts shows where the template puts
the text itself, which gives the loss mask of the assistant's turns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.)*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash before every character that a control string needs."""
    for special in "\\#<:":
        text = text.replace(special, "\\" + special)
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def marked_turns(turns: list[Turn]) -> str:
    """A template that writes `### role: text</turn>` lines with escaped roles and texts."""
    return "".join(f"### {escape(role)}: {escape(text)}</turn>\n" for role, text in turns)


def read_marked_turns(formatted: str) -> list[Turn]:
    """The turns that `marked_turns` has written."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def shared_prefix(a: str, b: str) -> int:
    """The number of characters that two strings share at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def locate_turns(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """(output, spans, rewrites): each turn's start and end, and those of its text, in characters.

    `rewrites` tells that some turn changed what was written before it; spans
    then start at the first change.
    """
    before, spans, rewrites = template([]), [], False
    for n, (role, text) in enumerate(turns, 1):
        after = template(turns[:n])
        start = len(before) if after.startswith(before) else shared_prefix(before, after)
        rewrites |= start < len(before)
        a, b = (template([*turns[: n - 1], (role, letter)]) for letter in "ab")
        head = shared_prefix(a, b)
        spans.append((start, len(after), head, len(after) - (len(a) - head - 1)))
        before = after
    return before, spans, rewrites


def _grouped(conversations: DataFrame) -> DataFrame:
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def format_conversations(conversations: DataFrame, template: Template = marked_turns, learn: str = "assistant") -> DataFrame:
    """One row per conversation: `formatted`, `spans` of turns, `loss` spans to learn from, `rewrites`.

    Rows are taken in the order of `turn`, those without one first, ties by
    role and text; repeated rows stay.  Null roles and texts are empty.  The
    text of every turn whose role is `learn` is under the loss mask.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for row in batch.slice(at, 256).to_pylist():
                    turns = [(t["role"], t["text"]) for t in row["turns"]]
                    formatted, spans, rewrites = locate_turns(turns, template)
                    loss = [{"start": s[2], "end": s[3]} for s, t in zip(spans, turns) if t[0] == learn]
                    rows.append({"conv_id": row["conv_id"], "formatted": formatted, "spans": [{"start": s[0], "end": s[1]} for s in spans], "loss": loss, "rewrites": rewrites})
                yield pa.RecordBatch.from_pylist(rows, schema)

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("spans", span), ("loss", span), ("rewrites", pa.bool_())])
    spans = "array<struct<start: long, end: long>>"
    grouped = _grouped(conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text"))
    return grouped.mapInArrow(render, f"conv_id long, formatted string, spans {spans}, loss {spans}, rewrites boolean")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of turns and learned text, read back from the formatted conversations."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                formatted = row["formatted"]
                turns = [read_marked_turns(formatted[s["start"] : s["end"]])[0] for s in row["spans"]]
                learned = "".join(unescape(formatted[s["start"] : s["end"]]) for s in row["loss"])
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((row["conv_id"], len(turns), sha256(said.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(formatted)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)] if rows else [pa.array([], t) for t in schema.types], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return format_conversations(conversations).mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
