"""Chat formatting that is proven reversible.

A conversation becomes one string of turns:

    <s>role[INST]text[/INST]</s>

A parser reads it back by the same marks.  Text that holds a mark, or looks like
an escaped one, would be read wrongly, so each turn is rendered, parsed and
compared with its source, and escaped if they differ: a mark inside text gets a
backslash behind its first character, and one that has backslashes there
already gets one more.  The parser takes one off.

Rows of a conversation are ordered by turn, then role, then text, nulls first.
Null roles and texts are empty.  Rows without conv_id are one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actuaria.llm.text import wider

BEGIN, OPEN, CLOSE, END = "<s>", "[INST]", "[/INST]", "</s>"
MARK = re.compile(r"<s>|\[INST\]|\[/INST\]|</s>")
# A mark's first character, backslashes, and the rest.
LIKE_MARK = re.compile(r"([<\[])(\\*)(s>|/s>|INST\]|/INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*(?:s>|/s>|INST\]|/INST\]))")


def escape(text: str) -> str:
    return LIKE_MARK.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Role, text, and where the text stands, of each turn.  The marks must follow
    each other in order, with nothing but role and text between them."""
    marks = list(MARK.finditer(formatted))
    turns, at = [], 0
    for k in range(0, len(marks), 4):
        own = marks[k : k + 4]
        if [m[0] for m in own] != [BEGIN, OPEN, CLOSE, END] or own[0].start() != at or own[2].end() != own[3].start():
            raise ValueError(f"no turn at character {at}")
        start, end = own[1].end(), own[2].start()
        turns.append((unescape(formatted[own[0].end() : own[1].start()]), unescape(formatted[start:end]), start, end))
        at = own[3].end()
    if at != len(formatted):
        raise ValueError(f"no turn at character {at}")
    return turns


def _same(formatted: str, role: str, text: str) -> bool:
    try:
        return [t[:2] for t in parse(formatted)] == [(role, text)]
    except ValueError:
        return False


def render_turn(role: str, text: str) -> str:
    """The turn as it is, or escaped where that doesn't parse to the same turn."""
    for change in (str, escape):
        formatted = f"{BEGIN}{change(role)}{OPEN}{change(text)}{CLOSE}{END}"
        if _same(formatted, role, text):
            return formatted
    raise ValueError("an escaped turn doesn't parse to its source")


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """``conv_id``, ``formatted``, and ``loss``: the spans (start and end in code
    points) of the texts of role ``learn``, on which a model is trained."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, losses = [], []
            for rows in b.column("turns"):
                source = [(t["role"] or "", t["text"] or "") for t in rows.as_py()]
                formatted = "".join(render_turn(*t) for t in source)
                read = parse(formatted)
                if [t[:2] for t in read] != source:
                    raise ValueError("a conversation doesn't parse to its source")
                texts.append(formatted)
                losses.append([{"start": a, "end": z} for role, _, a, z in read if role == learn])
            yield pa.RecordBatch.from_arrays([b.column("conv_id"), pa.array(texts, pa.string()), pa.array(losses, span)], ["conv_id", "formatted", "loss"])

    turn = F.struct("turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(render, wider(whole.select("conv_id"), "formatted string, loss array<struct<start:bigint,end:bigint>>"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What a trainer would read from formatted conversations: the number of turns, the
    characters under the loss mask, and digests of both, to hold against the source."""
    kinds = {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, loss in zip(b.column("formatted").to_pylist(), b.column("loss").to_pylist()):
                turns = parse(text)
                learnt = "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
                lines = "".join(f"{role}\n{said}\n" for role, said, _, _ in turns)
                rows.append((len(turns), sha256(lines.encode()).hexdigest(), len(learnt), sha256(learnt.encode()).hexdigest(), len(text)))
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())]
            yield pa.RecordBatch.from_arrays([b.column("conv_id"), *columns], ["conv_id", *kinds])

    schema = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.mapInArrow(read, wider(formatted.select("conv_id"), schema))
