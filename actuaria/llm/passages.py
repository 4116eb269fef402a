"""Removing passages that other documents have already.

A window is ``WINDOW`` words in a row.  A word goes if a window over it also stands
in a document with a smaller doc_id.  Windows are judged on the texts as given.

Suffix automata find the windows: an automaton of reference passages, streamed
with a text, tells at each word the longest match that ends there.  One automaton
of a whole corpus fits nowhere, so the reference is dealt into shards by content.
Each window names an anchor, the five words in it with the smallest hash.  Equal
windows have equal anchors, so they meet in one shard:

1. Texts are cut where the anchor changes, into overlapping segments of some 70
   words.  Segments whose anchor stands in one document only are done.
2. Of each different segment among the others, one copy goes to its anchor's shard.
3. Each shard builds its automaton and streams its segments through it, which gives
   the smallest doc_id of every window.
4. Documents look up their segments and remove what a smaller document owns.

Null texts have no words.  Repeated rows with one doc_id don't count as copies of
each other; documents without doc_id neither own windows nor lose any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actuaria.llm.text import byte_words, packed, wider, word_hashes
from actuaria.session import materialize

WINDOW = 50
ANCHOR = 5
LONGEST = 256
SHARD_WORDS = 1 << 17
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def segments(words: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of words, anchor, and a hash of the words, of each run of
    windows with one anchor.  ``words`` are the hashes of a text's words."""
    n = len(words)
    if n < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    grams = np.zeros(n - ANCHOR + 1, np.uint64)
    for k in range(ANCHOR):
        grams = grams * ODD + words[k : k + len(grams)]
    low, wide = _mixed(grams), 1
    while wide < window - ANCHOR + 1:
        step = min(wide, window - ANCHOR + 1 - wide)
        low, wide = np.minimum(low[:-step], low[step:]), wide + step
    start = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    ends = np.append(start[1:], len(low))
    if (ends - start).max() > LONGEST:
        start = np.concatenate([np.arange(a, z, LONGEST) for a, z in zip(start, ends)])
        ends = np.append(start[1:], len(low))
    # A polynomial's value over any stretch, from its running sums.
    powers = np.full(n, ODD)
    powers[0] = 1
    powers = np.cumprod(powers)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(words) * powers)])
    back = powers[n - 1 - start]
    return start, ends - start + window - 1, low[start], _mixed((sums[ends + window - 1] - sums[start]) * back)


def _cut(window: int):
    names = ["doc_id", "start", "n", "anchor", "content"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words, at = b.column("words"), b.column("words").offsets.to_numpy()
            flat = words.values.to_numpy().view(np.uint64)
            found = [segments(flat[a:z], window) for a, z in zip(at, at[1:])]
            rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            if len(rows):
                start, n, anchor, content = (np.concatenate(x) for x in zip(*found))
                columns = [start.astype(np.int32), n.astype(np.int32), anchor.view(np.int64), content.view(np.int64)]
                yield pa.RecordBatch.from_arrays([b.column("doc_id").take(pa.array(rows)), *map(pa.array, columns)], names)

    return cut


class SuffixAutomaton:
    """Of several sequences.  Each state stands for the stretches that end at the same
    places, and holds the smallest owner of a sequence with such a place."""

    def __init__(self, sequences: list[list[int]], owners: list[int]):
        self.next, self.link, self.length, self.owner = [{}], [-1], [0], [None]
        for words, owner in zip(sequences, owners):
            last = 0
            for word in words:
                last = self._add(last, word)
                known = self.owner[last]
                self.owner[last] = owner if known is None else min(known, owner)
        # Each stretch also ends wherever a longer one with its ending does.
        for s in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            up = self.link[s]
            if up > 0 and (self.owner[up] is None or self.owner[s] < self.owner[up]):
                self.owner[up] = self.owner[s]

    def _state(self, next_: dict, link: int, length: int) -> int:
        self.next.append(next_)
        self.link.append(link)
        self.length.append(length)
        self.owner.append(None)
        return len(self.link) - 1

    def _shorter(self, p: int, word: int) -> int:
        """The state of exactly ``p``'s longest stretch with ``word`` behind it."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        own = self._state(dict(self.next[q]), self.link[q], self.length[p] + 1)
        self.link[q] = own
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = own
            p = self.link[p]
        return own

    def _add(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._shorter(last, word)
        new, p = self._state({}, 0, self.length[last] + 1), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._shorter(p, word)
        return new

    def window_owners(self, words: list[int], window: int) -> Iterator[int | None]:
        """For each window of the text, the smallest owner of a sequence that has it."""
        state, matched = 0, 0
        for k, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while state and self.length[self.link[state]] >= window:
                state = self.link[state]
                matched = self.length[state]
            if k >= window:
                yield self.owner[state] if matched >= window else None


def _own(window: int):
    """Runs of windows with one owner, of each segment.  Rows come sorted by anchor;
    a shard holds all segments of its anchors."""
    run = pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32()), ("owner", pa.int64())]))

    def shard(rows: list[tuple]) -> pa.RecordBatch:
        texts = [np.frombuffer(r[3], np.int64).tolist() for r in rows]
        automaton, found = SuffixAutomaton(texts, [r[2] for r in rows]), []
        for words in texts:
            runs: list[dict] = []
            for at, owner in enumerate(automaton.window_owners(words, window)):
                if runs and runs[-1]["owner"] == owner:
                    runs[-1]["n"] += 1
                else:
                    runs.append({"at": at, "n": 1, "owner": owner})
            found.append(runs)
        keys = [pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)]
        return pa.RecordBatch.from_arrays([*keys, pa.array(found, run)], ["anchor", "content", "runs"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns)):
                if size >= SHARD_WORDS and row[0] != held[-1][0]:
                    yield shard(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3]) // 8
        if held:
            yield shard(held)

    return own


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the wanted segments of each text."""
    for b in batches:
        rows, at = [], b.column("words").offsets.to_numpy()
        flat = b.column("words").values.to_numpy()
        for doc, first, wanted in zip(b.column("doc_id").to_pylist(), at, b.column("wanted").to_pylist()):
            rows += [(w["anchor"], w["content"], doc, flat[first + w["start"] : first + w["start"] + w["n"]].tobytes()) for w in wanted]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["anchor", "content", "doc_id", "words"])


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``spans``: stretches of words (start and end) that documents with
    smaller doc_ids have as well.  Documents without any are left out."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), word_hashes(F.col("text")).alias("words"))
    cut = texts.mapInArrow(_cut(window), "doc_id bigint, start int, n int, anchor bigint, content bigint")
    cut = materialize(cut, "segments")

    shared = cut.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    first = cut.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "n")).alias("f"))
    wanted = first.join(shared, "anchor").select("f.doc_id", F.struct("f.start", "f.n", "anchor", "content").alias("w"))
    wanted = wanted.groupBy("doc_id").agg(F.collect_list("w").alias("wanted"))
    different = texts.join(wanted, "doc_id").mapInArrow(_fetch, "anchor bigint, content bigint, doc_id bigint, words binary")
    owned = different.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _own(window), "anchor bigint, content bigint, runs array<struct<at:int,n:int,owner:bigint>>")
    owned = materialize(owned, "window-owners")

    lost = cut.join(owned, ["anchor", "content"]).select("doc_id", "start", F.filter("runs", lambda r: r["owner"] < F.col("doc_id")).alias("runs"))
    span = F.transform("runs", lambda r: F.struct((F.col("start") + r["at"]).alias("start"), (F.col("start") + r["at"] + r["n"] + (window - 1)).alias("end")))
    return lost.where(F.size("runs") > 0).select("doc_id", span.alias("spans")).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``row`` (the document), ``n_words``, ``n_removed``, and ``kept``: the words that
    stay, joined by single spaces."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts, removed, kept = [], [], []
            for text, spans in zip(b.column("row").field("text"), b.column("spans").to_pylist()):
                words = byte_words(text.as_py())
                gone, at = 0, len(words)
                for span in sorted(spans or [], key=lambda s: -s["end"]):
                    end = min(span["end"], at)
                    if end > span["start"]:
                        gone += end - span["start"]
                        del words[span["start"] : end]
                        at = span["start"]
                counts.append(len(words) + gone)
                removed.append(gone)
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            columns = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays([b.column("row"), *columns], ["row", "n_words", "n_removed", "kept"])

    spans = materialize(repeated_spans(docs, window), "repeated-spans").withColumnRenamed("doc_id", "of")
    rows = packed(docs.withColumn("text", F.col("text").cast("string")), "doc_id")
    rows = rows.join(spans, rows["doc_id"] == spans["of"], "left").select("row", "spans")
    return rows.mapInArrow(remove, wider(rows.select("row"), "n_words bigint, n_removed bigint, kept string"))
