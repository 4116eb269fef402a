"""A dataset manifest: one digest that vouches for every row, and each row's proof.

Rows are the leaves of one hash tree for each source, in the order of their ids.  While a
tree has several nodes, every 16 neighbours are joined to the digest of their
digests; the trees' roots, by source, are joined in the same way to the root.  A row's
proof holds the digests beside its path, so that the row alone can be checked
against the root.

Trees are cut into blocks of 4,096 neighbours.  A first pass reduces each block to its top, and
the tops, which are few, form the tree above.  Then each block meets its top's proof
and finishes all of its rows: their proofs, and the root that follows from each row as
it is found now.

A null source is a source of its own, before all others.  Repeated rows are leaves of
their own.  An empty table has no root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actuaria.session import materialize

JOINED = 16
LEVELS = 3
OWN, ABOVE = "*", "/"


def digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length, so that no two rows read alike."""

    def told(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(told, values)).cast("binary"), 256)


def joined(nodes: str) -> str:
    return sha256(nodes.encode()).hexdigest()


def fold(node: str, proof: str) -> str:
    """The root that follows from a node and its proof."""
    for level in proof.split(ABOVE)[:-1]:
        node = joined(level.replace(OWN, node))
    return node


def siblings(proof: Column) -> Column:
    """The digests of a proof, one behind the other."""
    return F.replace(F.replace(proof, F.lit(OWN)), F.lit(ABOVE))


def reduced(nodes: list[str], levels: int, whole: bool) -> list[list[str]]:
    """A block's nodes, level by level from its own: up to its root if it is a whole tree."""
    found = [nodes]
    while len(found) <= levels and not (whole and len(found[-1]) == 1):
        below = found[-1]
        found.append([joined("".join(below[k : k + JOINED])) for k in range(0, len(below), JOINED)])
    return found


def proofs(levels: list[list[str]], above: str) -> list[str]:
    """Each node's proof, given that of the block's top."""
    found = [above]
    for nodes in levels[-2::-1]:
        runs = [nodes[k : k + JOINED] for k in range(0, len(nodes), JOINED)]
        found = ["".join(run[:k]) + OWN + "".join(run[k + 1 :]) + ABOVE + up for run, up in zip(runs, found) for k in range(len(run))]
    return found


def _placed(nodes: DataFrame) -> DataFrame:
    """Each node's place in its tree, and the tree's size.  No task holds a whole tree: nodes
    are sorted in ranges, and each range knows how many come before it."""
    order = [c for c in ("tree", "id", "node", "found") if c in nodes.columns]
    row = F.monotonically_increasing_id()  # the range, and the row in it
    stored = materialize(nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", row), "manifest-leaves")
    stored = stored.withColumn("range", F.shiftright("row", 33))
    ranges = stored.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    ranges = ranges.select("tree", "range", (F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return stored.join(ranges, ["tree", "range"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "range", "shift")


def _grown(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of theirs, up to one for each tree."""
    block = JOINED**levels

    def top(table: pd.DataFrame) -> pd.DataFrame:
        size, place = int(table["size"][0]), int(table["place"][0]) // block
        node = reduced(table.sort_values("place")["node"].tolist(), levels, size <= block)[-1][0]
        return pd.DataFrame({"tree": table["tree"][:1], "place": place, "size": -(-size // block), "node": node})

    tiers = [nodes]
    while (tiers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        below = tiers[-1].select("tree", "place", "size", "node")
        tops = below.groupBy("tree", F.floor(F.col("place") / block)).applyInPandas(top, "tree string, place bigint, size bigint, node string")
        tiers.append(materialize(tops, "manifest-tops"))
    return tiers


def _proven(tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The lowest tier's nodes with their proofs.  ``above`` has the ``proof`` of each tree's root."""
    block = JOINED**levels

    def prove(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place", ignore_index=True)
        within = reduced(nodes["node"].tolist(), levels, nodes["size"][0] <= block)
        nodes["proof"], nodes["subroot"] = proofs(within, above["proof"][0]), above["subroot"][0]
        if "found" in nodes:
            nodes["folded_root"] = [fold(found or node, proof) for found, node, proof in zip(nodes.pop("found"), nodes["node"], nodes["proof"])]
        return nodes.drop(columns="size")

    for nodes in reversed(tiers[: max(1, len(tiers) - 1)]):
        kinds = [f"{c} {t}" for c, t in nodes.dtypes if c not in ("size", "found")] + ["proof string", "subroot string"]
        kinds += ["folded_root string"] if "found" in nodes.columns else []
        by_block = nodes.groupBy("tree", F.floor(F.col("place") / block).alias("block"))
        above = by_block.cogroup(above.groupBy("tree", "place")).applyInPandas(prove, ", ".join(kinds))
    return above


def manifest(docs: DataFrame, leaf: Column, found: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot`` (its source's), ``root``, ``proof`` and ``folded_root`` of each row.

    ``leaf`` is the digest of the row, and ``found`` that of the row as it is found now (null: unchanged).
    ``folded_root`` follows from the latter and the proof, so it differs from ``root`` if the row has changed.
    A proof lists the levels from the leaf up, each closed by a slash; a star stands for the node itself.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # null comes first
    found = F.lit(None) if found is None else found
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").alias("id"), leaf.alias("node"), found.cast("string").alias("found"))
    # Ranges are found from a sample, which would compute every digest twice.
    tiers = _grown(_placed(materialize(leaves, "manifest-digests")), levels)
    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "node")
    upper = _grown(_placed(subroots), levels)
    top = upper[-1].select("node").first()
    none = upper[-1].select(F.lit("").alias("tree"), F.lit(0).cast("long").alias("place"), F.lit("").alias("proof"), F.lit("").alias("subroot"))
    above = _proven(upper, none, levels).select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("node").alias("subroot"))
    rows = _proven(tiers, materialize(above, "manifest-subroots"), levels)
    return rows.select(F.col("id").alias("doc_id"), F.col("node").alias("leaf"), "subroot", F.lit(top and top.node).alias("root"), "proof", "folded_root")
