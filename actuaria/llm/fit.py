"""Scoring documents by how much better a target's language model predicts them
than a background's (cross-entropy difference).

Both models are bigram models with the same vocabulary and smoothing.  Each different
word and pair of words has a count of its own, however many there are:

1. Documents are stored once, in chunks of some million words, in buckets by chunk.  All
   later steps read a chunk where it lies, so texts are never shuffled.
2. Each chunk lists its different words and pairs with two counts: in all its documents
   and in those of the target.  The lists are dealt into shards by ranges of hashes.
3. A shard adds its counts up and answers each chunk in the order of that chunk's list, so
   answers are counts alone.  They meet their chunk's documents, which are then scored.

So no task holds more than a chunk or a shard, and a word that is everywhere is sent
once for each chunk.  Hashes get longer as the corpus grows: at any size, fewer than one
word or pair in 100,000 shares its count with another.  Background counts are scaled to the
target's number of words, so that the smoothing weighs alike in both.

A document's score is the mean over its words of target loss minus background loss,
in nats: the lower, the more it reads like the target.  Documents without words
have score 0.  With an empty target or background, every score is 0.  Repeated rows
count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actuaria.llm.text import wider, word_count, word_hashes
from actuaria.session import materialize, scratch_path

CHUNK = 1 << 21
#: Bytes of text for which a bucket is made, and the most buckets that Spark allows by default.
BUCKET_BYTES = 32 << 20
MOST_BUCKETS = 100_000
SMOOTH = 4.0
UNSEEN = 0.5

LISTS = "shard int, chunk bigint, n int, keys binary, target binary, every binary"
ANSWERS = "shard int, chunk bigint, n int, target binary, every binary, different bigint, target_words bigint, words bigint"


def _table(rows: list[tuple], ddl: str) -> pa.Table:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in ddl.split(", ")]
    return pa.table([pa.array([r[k] for r in rows], kinds[kind]) for k, (_, kind) in enumerate(fields)], [name for name, _ in fields])


def _folded(numbers: np.ndarray) -> bytes:
    """Whole numbers with their highest bytes first, which compress well."""
    return pa.compress(numbers.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unfolded(block: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(block, 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(">u8").ravel().astype(np.uint64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers each row and the chunk it goes to.  Rows without words take room too."""
    own, size, place = TaskContext.get().partitionId() << 32, 0, 0
    for b in batches:
        ends = size + np.cumsum(b.column("n").to_numpy() + 1)
        size = int(ends[-1]) if len(ends) else size
        places = np.arange(place, place + len(ends))
        place += len(ends)
        yield b.append_column("chunk", pa.array(own + ends // CHUNK, pa.int64())).append_column("place", pa.array(places, pa.int64()))


def _in_chunks(docs: DataFrame) -> DataFrame:
    """The rows (``row``), stored in buckets by ``chunk``, with ``place`` and number of words ``n``."""
    spark = docs.sparkSession
    size = docs.agg(F.coalesce(F.sum(F.octet_length(F.col("text").cast("string"))), F.lit(0))).first()[0]
    # With fewer buckets than shuffle partitions, Spark would deal the texts anew.
    buckets = min(MOST_BUCKETS, max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES))
    rows = docs.select(F.struct("*").alias("row"), word_count(F.col("text")).alias("n"))
    rows = rows.mapInArrow(_chunks, wider(rows, "chunk bigint, place bigint"))
    name = f"chunks_{uuid4().hex}"
    rows.write.bucketBy(buckets, "chunk").option("path", scratch_path(spark, "chunks")).saveAsTable(name)
    stored = spark.table(name)
    # The files stay; only the name goes.
    spark.sql(f"DROP TABLE {name}")
    return stored


class _Words:
    """A chunk's words and pairs as keys.  Words have odd keys and pairs even ones."""

    def __init__(self, words: pa.ChunkedArray, bits: int):
        words = words.combine_chunks()
        at = words.offsets.to_numpy()
        self.n = np.diff(at)
        hashes = words.values.to_numpy()[at[0] : at[-1]].view(np.uint64)
        self.first = np.zeros(len(hashes), bool)
        self.first[(at[:-1] - at[0])[self.n > 0]] = True
        before = np.concatenate([hashes[:1], hashes[:-1]])
        pair = (before * np.uint64(0x9E3779B97F4A7C15) ^ hashes) * np.uint64(0xD6E8FEB86659FD93)
        pair = (pair ^ (pair >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        cut = np.uint64(64 - bits)
        self.keys = np.concatenate([hashes >> cut | np.uint64(1), (pair >> cut & ~np.uint64(1))[~self.first]])


def _list(bits: int, shards: int):
    def listed(docs: pa.Table, target: pa.Table) -> pa.Table:
        """A chunk's different keys by shard, each with its counts."""
        own = _Words(docs["words"], bits)
        liked = np.repeat(np.isin(docs["place"].to_numpy(), target["place"].to_numpy()), own.n)
        keys, at = np.unique(own.keys, return_inverse=True)
        every = np.bincount(at, minlength=len(keys))
        of_target = np.bincount(at[np.concatenate([liked, liked[~own.first]])], minlength=len(keys))
        shard = (keys >> np.uint64(bits - 32)) * np.uint64(shards) >> np.uint64(32)
        edges = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(keys)]
        chunk = docs["chunk"][0].as_py()
        rows = [
            (int(shard[a]), chunk, z - a, _folded(np.diff(keys[a:z], prepend=np.uint64(0))), _folded(of_target[a:z]), _folded(every[a:z]))
            for a, z in zip(edges, edges[1:]) if z > a
        ]
        return _table(rows, LISTS)

    return listed


def _answer(lists: pa.Table) -> pa.Table:
    """A shard's counts for each chunk's list, and a row with the shard's totals."""
    sizes = lists["n"].to_pylist()
    keys = np.concatenate([np.cumsum(_unfolded(k, n)) for k, n in zip(lists["keys"].to_pylist(), sizes)])
    different, at = np.unique(keys, return_inverse=True)
    ends = np.cumsum(sizes).tolist()
    sums = []
    for name in ("target", "every"):
        total = np.zeros(len(different), np.int64)
        for block, n, end in zip(lists[name].to_pylist(), sizes, ends):
            total[at[end - n : end]] += _unfolded(block, n).astype(np.int64)
        sums.append(total)
    shard, word = lists["shard"][0].as_py(), different % np.uint64(2) == 1
    rows = [(shard, None, 0, None, None, int(word.sum()), *(int(s[word].sum()) for s in sums))]
    for chunk, n, end in zip(lists["chunk"].to_pylist(), sizes, ends):
        rows.append((shard, chunk, n, *(_folded(s[at[end - n : end]]) for s in sums), 0, 0, 0))
    return _table(rows, ANSWERS)


def _rate(bits: int, vocabulary: int, target_words: int, words: int):
    def losses(own: _Words, answers: pa.Table) -> Iterator[np.ndarray]:
        answers, at = answers.sort_by("shard"), np.unique(own.keys, return_inverse=True)[1]
        word, pair = at[: len(own.first)], np.zeros(len(own.first), np.int64)
        pair[~own.first] = at[len(word) :]
        before = np.concatenate([word[:1], word[:-1]])
        row = np.repeat(np.arange(len(own.n)), own.n)
        for name, scale in (("target", 1.0), ("every", target_words / words)):
            counts = np.concatenate([_unfolded(b, n) for b, n in zip(answers[name].to_pylist(), answers["n"].to_pylist())]) * scale
            share = (counts[word] + UNSEEN) / (target_words + UNSEEN * vocabulary)
            # How often the word before occurs is the size of the pair's choice.
            choice, seen = np.where(own.first, 0, counts[before]), np.where(own.first, 0, counts[pair])
            yield np.bincount(row, -np.log((seen + SMOOTH * share) / (choice + SMOOTH)), len(own.n)) / np.maximum(own.n, 1)

    def rate(docs: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Words(docs["words"], bits)
        means = list(losses(own, answers)) if target_words and len(own.first) else [np.zeros(len(own.n))] * 2
        columns = [docs["row"], pa.array(own.n.astype(np.int64)), *map(pa.array, means), pa.array(means[0] - means[1])]
        return pa.table(columns, ["row", "n_words", "target_loss", "background_loss", "score"])

    return rate


def score(docs: DataFrame, target: DataFrame, key: str = "doc_id") -> DataFrame:
    """``row`` (the document), ``n_words``, ``target_loss``, ``background_loss`` (means over
    its words) and ``score``.  ``target`` names the documents to be like by their ``key``;
    all documents are the background.  A null key names none, a repeated one all its rows."""
    rows = _in_chunks(docs)
    words = rows.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    bits = min(64, max(40, words.bit_length() + 18))

    named = rows.select("chunk", "place", F.col("row")[key].alias("key")).join(target.select(F.col(key).alias("key")), "key", "left_semi")
    hashed = rows.select("chunk", "place", word_hashes(F.col("row.text")).alias("words")).where("n > 0")
    lists = hashed.groupBy("chunk").cogroup(named.select("chunk", "place").toDF("own", "place").groupBy("own"))
    lists = lists.applyInArrow(lambda docs, liked: _list(bits, 1 + words // CHUNK)(docs, liked) if len(docs) else _table([], LISTS), LISTS)
    answers = materialize(lists.groupBy("shard").applyInArrow(_answer, ANSWERS), "word-counts")
    totals = answers.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("different", "target_words", "words")]).first()

    told = answers.where("chunk is not null").select("chunk", "shard", "n", "target", "every")
    texts = rows.select("chunk", "row", word_hashes(F.col("row.text")).alias("words"))
    rated = texts.groupBy("chunk").cogroup(told.groupBy("chunk"))
    return rated.applyInArrow(_rate(bits, *totals), wider(rows.select("row"), "n_words bigint, target_loss double, background_loss double, score double"))
