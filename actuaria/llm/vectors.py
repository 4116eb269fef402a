"""Near-duplicate vectors by sorted projection passes.

Each pass hashes every vector to one bit per random direction (the side of the
plane it lies on), sorts the vectors by all bits together, and compares each
with the next ``WINDOW`` of the order.  Similar vectors share a long prefix in
most passes.  A vector whose window still has links at its end goes on comparing
until ``WINDOW`` neighbours in a row don't link, so a dense group loses nothing
to the window.  Every pair is verified, so no false link is ever returned.

Equal vectors are compared once and counted as often as they occur.  Vectors
that are null, zero or hold null or non-finite numbers, or have no label, link
with nothing; so do vectors of different lengths.  Repeated rows are vectors of
their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actuaria.llm.components import components
from actuaria.session import materialize

LEAST = 0.98
PASSES = 16
WINDOW = 32
PLANES = 48
BLOCK = 1 << 15


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _keys(passes: int):
    """One row for each vector and pass, with its place in the pass's order."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths = np.asarray(b.column("n"))
            for n in np.unique(lengths):
                own = b.filter(pa.array(lengths == n))
                unit = _matrix(own.column("vector"))
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                for k in range(passes):
                    planes = np.random.default_rng([int(n), k]).standard_normal((int(n), PLANES))
                    key = (unit @ planes > 0) @ (1 << np.arange(PLANES - 1, -1, -1))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), k, np.int32)), *own.columns, pa.array(key)], ["pass", *own.schema.names, "key"]
                    )

    return keys


def near_pairs(group: np.ndarray, vectors: np.ndarray, least: float, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group with cosine ``least`` or more, among rows near
    each other in the given order.  Rows of a group lie together."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    n, far = len(unit), 0
    last, rows = np.zeros(n, np.int64), np.arange(n)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(rows):
        far += 1
        rows = rows[(rows + far < n) & (far - last[rows] <= window)]
        rows = rows[group[rows] == group[rows + far]]
        for at in range(0, len(rows), BLOCK):
            a = rows[at : at + BLOCK]
            near = a[np.einsum("ij,ij->i", unit[a], unit[a + far]) >= least]
            last[near] = far
            found.append((near, near + far))
    a, b = zip(*found) if found else ([np.arange(0)], [np.arange(0)])
    return np.concatenate(a), np.concatenate(b)


def _compare(least: float, window: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        # Vectors of one length lie together, as do those of one label among them.
        names = [np.asarray(table[c].combine_chunks()) for c in ("pass", "n", "label")]
        change = np.any([x[1:] != x[:-1] for x in names], axis=0)
        edges = [0, *(np.flatnonzero(names[1][1:] != names[1][:-1]) + 1).tolist(), len(table)]
        group, ids = np.concatenate([[0], np.cumsum(change)]), np.asarray(table["id"].combine_chunks())
        for a, z in zip(edges, edges[1:]):
            x, y = near_pairs(group[a:z], _matrix(table["vector"].slice(a, z - a).combine_chunks()), least, window)
            x, y = ids[a:z][x], ids[a:z][y]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])

    return compare


def near_duplicates(vectors: DataFrame, least: float = LEAST, passes: int = PASSES, window: int = WINDOW) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest vec_id reachable) and ``kept`` (whether that is the vector itself)."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    sound = rows.where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    distinct = sound.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = materialize(distinct, "distinct-vectors").where(F.col("id").isNotNull())

    label = F.xxhash64("label").alias("label")
    hashed = distinct.select("id", label, F.size("vector").alias("n"), "vector")
    kind = dict(hashed.dtypes)["vector"]
    ordered = hashed.mapInArrow(_keys(passes), f"pass int, id bigint, label bigint, n int, vector {kind}, key bigint")
    ordered = ordered.repartitionByRange("pass", "n", "label", "key").sortWithinPartitions("pass", "n", "label", "key", "id")
    pairs = materialize(ordered.mapInArrow(_compare(least, window), "a bigint, b bigint").distinct(), "vector-links")

    copies = distinct.select("id", "copies")
    both = pairs.union(pairs.select("b", "a")).toDF("id", "other")
    links = both.join(copies.toDF("other", "n"), "other").groupBy("id").agg(F.sum("n").alias("others"))
    reached = components(pairs).withColumnRenamed("node", "id")
    groups = materialize(
        distinct.join(links, "id", "left").join(reached, "id", "left").select(
            "label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ), "vector-groups")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(groups, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
