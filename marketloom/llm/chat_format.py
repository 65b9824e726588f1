"""Training text from conversations, with the spans that the loss covers.

A template is a black box: turns in, one string out. It is rendered for successive turn
prefixes. Where each output starts with the one before, the added part is the new turn's
span; two probe texts in the turn's place show which part of the span is the text itself.
Where an output does not start with the one before, the template rewrites history: spans
would be wrong, so the conversation is marked and gets no loss.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]
LEARNED = "assistant"
PROBES = ("0", "1")


def escape(text: str) -> str:
    """Put a backslash into each ``<|``, and one more into those that have some already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def tagged(turns: list[Turn]) -> str:
    """``<|role|>``, the escaped text and ``<|end|>`` per turn; no text can hold a mark."""
    return "".join(f"<|{quote(role, safe=' ')}|>\n{escape(text)}<|end|>\n" for role, text in turns)


def read_tagged(formatted: str) -> list[Turn]:
    """The turns that ``tagged`` wrote."""
    return [(unquote(role), unescape(text)) for role, text in re.findall(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", formatted, re.DOTALL)]


def _common(a: str, b: str) -> int:
    return len(os.path.commonprefix([a, b]))


def spans(turns: list[Turn], template: Template, learned: str = LEARNED) -> tuple[str, list[tuple[int, int]], int | None]:
    """(formatted text, text span of each ``learned`` turn, first turn that rewrote history or None)."""
    out, found = template([]), []
    for k, (role, text) in enumerate(turns):
        now = template(turns[:k + 1])
        if not now.startswith(out):
            return template(turns), [], k
        if role == learned:
            a, b = (template([*turns[:k], (role, probe)]) for probe in PROBES)
            head, tail = _common(a, b), len(a) - _common(a, b) - len(PROBES[0])
            if len(a) != len(b) or a[:head] != now[:head] or a[len(a) - tail:] != now[len(now) - tail:]:
                return template(turns), [], k
            found.append((head, len(now) - tail))
        out = now
    return out, found, None


def format_conversations(turns: DataFrame, template: Template = tagged) -> DataFrame:
    """(conv_id, formatted, loss, rewritten_at) from rows (conv_id, turn, role, text).

    Rows go by turn, ties by role and text, null turns first; repeated rows are all kept. Null
    roles and texts count as empty. ``loss`` lists (start, end) spans of learned texts in
    ``formatted``. A conversation is one training example, so it has to fit into a task.
    """
    talks = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t")) \
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, loss, at = spans([(t["role"], t["text"]) for t in row["turns"]], template)
                yield pa.RecordBatch.from_pylist(
                    [{"conv_id": row["conv_id"], "formatted": text, "loss": [{"start": a, "end": b} for a, b in loss], "rewritten_at": at}], schema)

    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("loss", pa.list_(span)), ("rewritten_at", pa.int32())])
    return talks.mapInArrow(run, "conv_id long, formatted string, loss array<struct<start:int,end:int>>, rewritten_at int")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, read turns and learned texts back from the output and digest them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                read = read_tagged(row["formatted"])
                learned = "".join(unescape(row["formatted"][x["start"]:x["end"]]) for x in row["loss"])
                rows.append((row["conv_id"], len(read), hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in read).encode()).hexdigest(),
                             len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(row["formatted"])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return format_conversations(turns).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
