"""Near-duplicates by SimHash: documents whose fingerprints differ in few bits.

Fingerprints of equal documents are equal, so the search runs on distinct
fingerprints.  With ``RADIUS`` differing bits at most, two fingerprints of
``RADIUS + 2`` blocks agree in two blocks at least.  Each pair of blocks and its
value names a shard, and each shard holds a BK-tree: a node's children are
keyed by their bit distance to it, and a search follows only the keys within
the radius of its own distance.  No link is missed, and no shard depends on
the whole corpus.

Documents of no words have fingerprint zero, linked like any other.  Rows that
share a doc_id are one document.  The component of documents that all lack a
doc_id is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actuaria.llm.components import components, smallest_reachable
from actuaria.llm.text import wider
from actuaria.session import materialize

SHINGLE = 4
RADIUS = 4
BITS = 64
AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Bit k is set if it is set in over half of the shingles' hashes."""
    w = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not w:
        return 0
    line = b" ".join(w)
    ends = np.cumsum([len(x) + 1 for x in w])
    starts = [0, *ends[:-shingle].tolist()] if len(w) > shingle else [0]
    stops = (ends[shingle - 1 :] - 1).tolist() if len(w) >= shingle else [len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(starts, stops, strict=True)), np.uint64, len(starts))
    counts = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), AT_ONCE):
        bits = np.unpackbits(hashes[k : k + AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, *more: str) -> DataFrame:
    """``doc_id``, columns named in ``more``, and ``print``, the fingerprint as a signed integer."""
    own = ["doc_id", *more]

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in b.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([*map(b.column, own), pa.array(found.view(np.int64))], [*own, "print"])

    docs = docs.select(*own, F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(prints, wider(docs.select(*own), "print bigint"))


def bk_trees(shards: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One BK-tree for each shard, all grown together: each row's parent (itself
    for a root) and its distance to it.  Rows of a shard lie together and are
    distinct; a parent stands before its children."""
    n = len(prints)
    _, first, of = np.unique(shards, return_index=True, return_inverse=True)
    at = first[of]
    parent, distance = at.copy(), np.zeros(n, np.int64)
    down = np.flatnonzero(at != np.arange(n))
    while len(down):
        far = np.bitwise_count(prints[down] ^ prints[at[down]]).astype(np.int64)
        _, first, of = np.unique(at[down] * (BITS + 1) + far, return_index=True, return_inverse=True)
        child = down[first]
        parent[child], distance[child] = at[child], far[first]
        at[down] = child[of]
        down = down[at[down] != down]
    return parent, distance


def linked(shards: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each row the smallest row of its shard that it reaches over links of
    ``radius`` bits at most, found by searching the shard's BK-tree."""
    n = len(prints)
    parent, distance = bk_trees(shards, prints)
    nodes = np.flatnonzero(parent != np.arange(n))
    key = parent[nodes] * (BITS + 1) + distance[nodes]
    order = np.argsort(key, kind="stable")
    nodes, key = nodes[order], key[order]
    _, first, of = np.unique(shards, return_index=True, return_inverse=True)
    label = np.arange(n)
    todo = [(q, first[of[q]]) for q in np.array_split(np.arange(n), n // AT_ONCE + 1)]
    while todo:
        query, node = todo.pop()
        if len(query) > AT_ONCE:
            half = len(query) // 2
            todo += [(query[:half], node[:half]), (query[half:], node[half:])]
            continue
        far = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
        near = (far <= radius) & (query != node)
        if near.any():
            a, b = label[query[near]], label[node[near]]
            if (a != b).any():
                label = smallest_reachable(n, a, b)[label]
        low = np.searchsorted(key, node * (BITS + 1) + np.maximum(far - radius, 0))
        high = np.searchsorted(key, node * (BITS + 1) + np.minimum(far + radius, BITS), side="right")
        count = high - low
        if count.sum():
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            query, node = np.repeat(query, count), nodes[np.repeat(low, count) + step]
            # What stands below a node comes after it, and is found from there.
            before = node < query
            todo.append((query[before], node[before]))
    return label


def _links(radius: int):
    """Links from each fingerprint to the first it reaches in its shard.  The rows
    come sorted by shard; whole shards are searched together."""

    def search(rows: list[np.ndarray]) -> pa.RecordBatch:
        shards, prints = np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows])
        to = linked(shards, prints.view(np.uint64), radius)
        own = to != np.arange(len(to))
        return pa.RecordBatch.from_arrays([pa.array(prints[own]), pa.array(prints[to[own]])], ["a", "b"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for b in batches:
            rows = np.array([b.column(0).to_numpy(), b.column(1).to_numpy()])
            last = np.searchsorted(rows[0], rows[0, -1]) if len(rows[0]) else 0
            if last and sum(map(lambda r: r.shape[1], held)) + last >= AT_ONCE:
                yield search([*held, rows[:, :last]])
                held, rows = [], rows[:, last:]
            held.append(rows)
        if held:
            yield search(held)

    return links


def _shard(blocks: int) -> Column:
    """All pairs of blocks with their values, as one number each."""
    bounds = [BITS * k // blocks for k in range(blocks + 1)]
    block = [F.shiftrightunsigned("print", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(bounds, bounds[1:])]
    wide = -(-BITS // blocks)
    keys = [
        F.shiftleft(block[i], wide).bitwiseOR(block[j]).bitwiseOR(F.lit(k << (2 * wide)))
        for k, (i, j) in enumerate(combinations(range(blocks), 2))
    ]
    return F.explode(F.array(*keys))


def _grouped(docs: DataFrame, shingle: int, radius: int, *more: str) -> DataFrame:
    """Fingerprints with their ``component`` (its smallest fingerprint) and its
    ``component_id`` (its smallest doc_id)."""
    prints = materialize(fingerprints(docs, shingle, *more), "fingerprints")
    distinct = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    shards = distinct.select(_shard(radius + 2).alias("shard"), "print")
    links = shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(_links(radius), "a bigint, b bigint")
    reached = components(links).withColumnRenamed("node", "print")
    groups = distinct.join(reached, "print", "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = materialize(groups.join(smallest, "component").select("print", "component", "component_id"), "fingerprint-groups")
    return prints.join(groups, "print")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (the smallest
    doc_id reachable over links) of every document."""
    digits = F.lpad(F.lower(F.hex("print")), 16, "0")
    return _grouped(docs, shingle, radius).select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row of each group, with its own columns: that with the smallest doc_id, and among
    rows with that doc_id the one with the smallest hash.  Rows without doc_id come last."""
    # Hashes pass over nulls, so where these stand is hashed as well.
    mark = F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns]).alias("mark")
    found = _grouped(docs.select("doc_id", "text", mark), shingle, radius, "mark")
    first = found.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "mark")).alias("first"))
    rows = docs.select(F.struct("*").alias("row"), mark).groupBy("mark").agg(F.first("row").alias("row"))
    return rows.join(first.select("first.mark"), "mark", "left_semi").select("row.*")
