"""Hard negatives: for each anchor and each of its nearest rows of the same label, the
nearest rows of other labels that score clearly less.

Scores are inner products of whole numbers, and exact.  Matrices are multiplied modulo
several small primes in single precision, which holds every such sum exactly, and the
remainders of one score together give the score with its sign.

Rows are dealt into groups of bounded size, and every anchor visits every group, in
batches: no task holds all anchors or all rows.  Each group hands on its best few for each
anchor, and these are ranked together.

Rows without id or label, and vectors that are null, empty or hold null or non-finite numbers,
take no part.  Repeated rows count once.  Vectors of different lengths are not compared.
Vectors whose scores may exceed 62 bits stop the search with an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actuaria.session import materialize

PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
EXACT = 1024  # so many products of two remainders stay below 2^24
HELD = 1 << 20  # numbers in the vectors of one group
TILE = 1 << 20  # scores at a time


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    rest = x % prime
    return rest - prime * (rest > prime // 2)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    longest = [float(np.square(x, dtype=np.float64).sum(axis=1).max(initial=0)) for x in (a, b)]
    most = int(np.sqrt(longest[0]) * np.sqrt(longest[1]) * 1.001) + 1
    if most >= 1 << 62:
        raise ValueError("the vectors are too long for exact scores")
    found, span = np.zeros((len(a), len(b)), np.int64), 1
    for prime in PRIMES:
        if span > 2 * most:
            break
        x, y = (_centred(m, prime).astype(np.float32) for m in (a, b))
        rest = np.zeros_like(found)
        for k in range(0, x.shape[1], EXACT):
            rest += (x[:, k : k + EXACT] @ y[:, k : k + EXACT].T).astype(np.int64)
        # The multiple of all primes so far that mends this prime's remainder.
        step = _centred((rest - found) % prime * pow(span, -1, prime), prime)
        with np.errstate(over="ignore"):
            found += step * np.int64(span)
        span *= prime
    return found


def share(score: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of each score, rounded down."""
    whole, rest = np.divmod(score, 100)
    return whole * percent + rest * percent // 100


def _whole_numbers(column: pa.Array, scale: float) -> np.ndarray:
    numbers = np.floor(np.asarray(column.flatten(), np.float64) * scale).reshape(len(column), -1)
    if np.abs(numbers).max(initial=0) >= 1 << 62:
        raise ValueError("the vectors are too long for exact scores")
    return numbers.astype(np.int64)


def _best(ids: np.ndarray, vectors: np.ndarray, anchor_ids: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, first: int):
    """For each anchor and each of its windows of scores, the first rows inside: anchor, window,
    row and score.  An anchor never finds its own id."""
    for at in range(0, len(anchors), step := max(1, TILE // max(1, len(vectors)))):
        scores, lowest, highest = products(anchors[at : at + step], vectors), low[at : at + step], high[at : at + step]
        inside = (scores >= lowest.min(axis=1, keepdims=True)) & (scores <= highest.max(axis=1, keepdims=True))
        a, r = np.nonzero(inside & (anchor_ids[at : at + step, None] != ids))
        score = scores[a, r]
        order = np.lexsort((ids[r], -score, a))
        a, r, score = a[order], r[order], score[order]
        for w in range(low.shape[1]):
            fit = np.flatnonzero((lowest[a, w] <= score) & (score <= highest[a, w]))
            fit = fit[np.arange(len(fit)) - np.searchsorted(a[fit], a[fit]) < first]
            yield a[fit] + at, np.full(len(fit), w), r[fit], score[fit]


def _visit(scale: float, first: int, window: tuple[int, int] | None):
    """Searches each group for the anchors that come behind its rows: among rows of their
    label, or of others with scores in a window below each positive's."""
    least, most = np.iinfo(np.int64).min, np.iinfo(np.int64).max

    def search(rows: pa.Table, vectors: np.ndarray, anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels = (np.asarray(rows[c].combine_chunks()) for c in ("id", "label"))
        anchor_ids, anchor_labels = np.asarray(anchors["id"]), np.asarray(anchors["label"])
        own, positives = _whole_numbers(anchors["vector"], scale), anchors["positives"].to_pylist()
        for label in np.unique(anchor_labels):
            asked, met = np.flatnonzero(anchor_labels == label), np.flatnonzero((labels == label) == (window is None))
            low, high = np.full((len(asked), 1), least), np.full((len(asked), 1), most)
            if window:
                widest = max(len(positives[k]) for k in asked)
                score = [[p["score"] for p in positives[k]] for k in asked]
                low, high = (np.array([[*edge(np.array(s, np.int64)), *[empty] * (widest - len(s))] for s in score], np.int64) for edge, empty in (
                    (lambda s: -share(-s, window[0]), most), (lambda s: share(s, window[1]), least)))
            for a, w, r, score in _best(ids[met], vectors[met], anchor_ids[asked], own[asked], low, high, first):
                of = [positives[k][j] if window else {"id": None, "score": None} for k, j in zip(asked[a].tolist(), w.tolist())]
                columns = [anchor_ids[asked[a]], [p["id"] for p in of], [p["score"] for p in of], ids[met][r], score]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "id", "score"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, vectors = None, [], None
        for b in batches:
            keys = np.stack([np.asarray(b[c].cast(pa.int64())) for c in ("n", "group", "asks")])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), b.num_rows]
            for a, z in zip(edges, edges[1:]):
                if a == z:
                    continue
                part, own = b.slice(a, z - a), tuple(keys[:2, a])
                if own != group:
                    group, held, vectors = own, [], None
                if not keys[2, a]:
                    held.append(part)
                elif held:
                    rows = pa.Table.from_batches(held)
                    if vectors is None:
                        vectors = _whole_numbers(rows["vector"].combine_chunks(), scale)
                    yield from search(rows, vectors, part)

    return visit


def _ranked(rows: DataFrame, anchors: DataFrame, groups: DataFrame, visit, first: int) -> DataFrame:
    """The first rows for each anchor and positive, over all groups."""
    dealt = rows.join(groups, "n").withColumns({"group": F.pmod(F.xxhash64("id", "label", "vector"), "groups"), "asks": F.lit(False)})
    asking = anchors.join(groups, "n").withColumns({"group": F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)), "asks": F.lit(True)})
    both = dealt.unionByName(asking, allowMissingColumns=True).drop("groups")
    met = both.repartition("n", "group").sortWithinPartitions("n", "group", "asks")
    found = met.mapInArrow(visit, "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)


def mine(vectors: DataFrame, anchor: Column, scale: float = 256, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Each number x of a vector counts as the whole number below ``scale`` times x.  ``anchor`` is
    the condition that makes a row of ``vec_id``, ``label`` and ``embedding`` an anchor.  A negative's score
    lies within ``window``, in percent of the positive's.  Equal scores are ranked by id.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size(v) > 0)
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.when(F.col("label").isNotNull(), F.xxhash64("label")).alias("label"),
        F.col("embedding").alias("vector"), anchor.alias("anchor"),
    )
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    stored = materialize(rows.distinct().withColumn("n", F.size("vector")), "sound-vectors")
    groups = stored.groupBy("n").agg(F.ceil(F.count("*") * F.col("n") / HELD).alias("groups"))
    rows, anchors = stored.drop("anchor"), stored.where("anchor").drop("anchor")

    none = F.lit(None).cast("array<struct<id:bigint,score:bigint>>").alias("positives")
    near = _ranked(rows, anchors.select("*", none), groups, _visit(scale, positives, None), positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asking = anchors.join(materialize(near, "positives").withColumnRenamed("anchor_id", "id"), "id")
    found = _ranked(rows, asking, groups, _visit(scale, negatives, window), negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
