"""Mixing sources to target weights by dependent rounding.

Each source gets a target number of words.  Every document of a source is then
due the same number of copies, say 1.3: one copy for certain, and another with
probability 0.3.  Rounding these by independent draws would miss the target by
chance.  Instead documents meet in pairs, and probability moves from one to the
other, by a random step that leaves the expected words as they are, until one
of the two is certain.  The other meets the next document.

The pairs form a tree: nodes of some thousand documents are rounded side by
side, and what they leave open meets in the next level.  A node leaves some
documents of every size open, and if the last document to be rounded is a large
one, smaller ones make up for it, so that a source misses its target by a few words.

Sizes are word counts; null texts have none.  Sources are ordered by code point
with null as the last source.  Rows that share doc_id and source are one
document of their joint size.  Equal input gives equal output.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actuaria.llm.text import packed, word_count
from actuaria.session import materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
NODE = 4096
OPEN = 8


def targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """``target`` beside each ``source`` and its ``source_size``: ``share`` of all words
    by weight, at most ``most`` times the source's size.

    With sources in the order of how soon they fill up, the excess of the full ones
    raises the level (words per weight) of the rest; the highest level is the final one.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.lit(list(weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int") + 1)
    soon = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source"))
    before, rest = soon.rowsBetween(Window.unboundedPreceding, -1), soon.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most
    return (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("level", (F.sum("source_size").over(everything) * share - full) / F.sum("weight").over(rest))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(F.col("source_size") * F.lit(float(most)), F.col("level") * F.col("weight")).alias("target"))
    )


def round_pairs(sizes: np.ndarray, chances: np.ndarray, seed: list[int], leave: int) -> np.ndarray:
    """Chances after rounding: all but ``leave`` documents of each size (in powers of
    two) and one more are 0 or 1.  With ``leave`` 0 all are."""
    left = chances.copy()
    rng = np.random.default_rng(seed)
    open_ = np.flatnonzero((chances > 0) & (chances < 1) & (sizes > 0))
    if leave:
        kind = np.frexp(sizes[open_].astype(float))[1]
        mixed = np.lexsort((rng.random(len(open_)), kind))
        _, first, of = np.unique(kind[mixed], return_index=True, return_inverse=True)
        open_ = open_[mixed[np.arange(len(mixed)) - first[of] >= leave]]
    open_ = open_[np.argsort(-sizes[open_], kind="stable")].tolist()
    draws = rng.random(len(open_) + 1).tolist()
    held, p, s = -1, 0.0, 0.0
    for i, draw in zip(open_, draws):
        q, t = float(left[i]), float(sizes[i])
        if held >= 0:
            up, down = min((1 - p) * s, q * t), min(p * s, (1 - q) * t)
            move = up if draw * (up + down) < down else -down
            # Exactly one of the two bounds that a move can meet is hit, or both.
            p_new = 1.0 if move == (1 - p) * s else 0.0 if move == -p * s else p + move / s
            q_new = 0.0 if move == q * t else 1.0 if move == -(1 - q) * t else q - move / t
            left[held], left[i] = p_new, q_new
            if 0 < p_new < 1:
                p = p_new
                continue
            q = q_new
        held, p, s = (i, q, t) if 0 < q < 1 else (-1, 0.0, 0.0)
    if held >= 0 and not leave:
        left[held] = float(draws[-1] < p)
        miss = p * s - left[held] * s
        for i in open_:
            # One large document may be left; smaller ones make up for its rounding.
            if i != held and sizes[i] <= abs(miss) and left[i] == (miss < 0):
                left[i] = 1 - left[i]
                miss -= (2 * left[i] - 1) * sizes[i]
    return left


def _round(level: int, leave: int, seed: int):
    def node(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("order", "ascending")])
        source = crc32((table["source"][0].as_py() or "").encode("utf-8", "surrogatepass"))
        at = [seed, level, source, table["node"][0].as_py()]
        left = round_pairs(np.asarray(table["size"]), np.asarray(table["chance"]), at, leave)
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(left))

    return node


def mix(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (its source's), ``copies``
    and ``taken`` (copies times size) of every document."""
    sizes = docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"))
    sizes = materialize(sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "sizes")
    goals = materialize(targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "targets")

    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sizes.join(goals.withColumnRenamed("source", "goal"), sizes["source"].eqNullSafe(F.col("goal"))).drop("goal")
    rows = rows.withColumn("sure", F.floor(due)).withColumn("chance", F.when(F.col("size") > 0, due - F.col("sure")).otherwise(0.0))
    rows = rows.withColumn("order", F.xxhash64("doc_id", "source"))

    decided, level = [], 0
    while True:
        most_open = rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        nodes = -(-most_open // NODE)
        # Another hash on each level, so that documents of one node part.
        node = F.pmod(F.xxhash64("order", F.lit(level)), F.lit(max(nodes, 1))).alias("node")
        rows = rows.drop("node").select("*", node)
        rounded = rows.groupBy("source", "node").applyInArrow(_round(level, OPEN if nodes > 1 else 0, seed), rows.schema)
        rounded = materialize(rounded, "rounded")
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(rounded.where(~open_))
        if nodes <= 1:
            break
        rows, level = rounded.where(open_), level + 1
    result = decided[0]
    for more in decided[1:]:
        result = result.union(more)
    copies = (F.col("sure") + F.col("chance")).cast("long")
    return result.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def take(docs: DataFrame, **parameters) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    copies = mix(docs, **parameters).where("copies > 0").select(F.col("doc_id").alias("id"), F.col("source").alias("of"), "copies")
    rows = packed(docs, "doc_id").withColumn("source", F.col("row.source").cast("string"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("of"))
    return rows.join(copies, same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
