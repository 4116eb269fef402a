"""Best-fit packing of tokenized documents into training sequences.

A document is its tokens and one closing token.  Only documents longer than a
sequence are cut.  Pieces are packed by best fit, longest first; then a local
search exchanges pieces between underfull sequences (one for one, two for one,
or a plain move) so that full ones grow fuller and others empty, until one
sequence fewer is needed.

The work is a tree: nodes of some thousand pieces are packed side by side, and
each hands the pieces of its emptiest sequences to the next level, where they
meet those of other nodes.  Only lengths take part; the tokens wait in a stored table
and join their places at the end.

Null and empty texts are documents of the closing token alone.  Repeated rows
are packed as often as they occur.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actuaria.llm.text import SPACES, whole
from actuaria.session import materialize

LENGTH = 2048
CLOSING = 0
NODE = 8192
HAND_ON = 512
CACHED = 1 << 19
ROWS = 1024
BLANK = np.isin(np.arange(256), list(SPACES.encode()))


def _encode(words: list[bytes], model) -> Iterator[bytes]:
    """Tokens of each word, from one text of all of them: a token belongs to the word
    in which it starts."""
    for at in range(0, len(words), 4096):
        texts = [w.decode("utf-8", "replace") for w in words[at : at + 4096]]
        found = model.encode(" ".join(texts), add_special_tokens=False)
        starts = np.fromiter((o[0] for o in found.offsets), np.int64, len(found.ids))
        ids, ends = np.array(found.ids, "<u4"), np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
        yield from (ids[a:z].tobytes() for a, z in zip([0, *ends.tolist()], ends.tolist()))


def tokens(texts: pa.Array, model, cache: dict[bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts, one behind the other, and where each text's end.

    The tokenizer never joins characters across white space, nor a letter with a mark
    behind it, and takes capitals as small letters.  So each different word is encoded
    once, without its last mark, and then looked up.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    capital = (data >= 65) & (data <= 90)
    # Names of special tokens stand between <| and |> and are told apart by case.
    named = np.asarray(pc.match_substring(texts, "<|").cast(pa.uint8())).view(bool)
    if named.any():
        capital &= ~np.repeat(named, np.diff(offsets))
    data = data | (capital.view(np.uint8) << 5)

    letter = ~BLANK[data]
    starts = letter.copy()
    starts[1:] &= ~letter[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    starts[first] = letter[first]
    places = np.r_[0, np.cumsum(letter)]  # in the texts without white space
    begins = places[np.flatnonzero(starts)]
    edges = np.r_[begins, places[-1]].astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(edges), pa.py_buffer(data[letter])]).dictionary_encode()

    different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    if len(cache) > CACHED:
        cache.clear()
    new = [w for w in different if w not in cache]
    # What ends in one of these marks right behind a letter is two tokens' texts.
    marked = {w for w in new if w[-1:] in b".,;:!?" and len(w) > 1 and w[:-1].decode("utf-8", "replace").lower()[-1].isalpha()}
    plain = [w for w in {w for w in new if w not in marked}.union(*((w[:-1], w[-1:]) for w in marked)) if w not in cache]
    cache.update(zip(plain, _encode(plain, model)))
    cache.update({w: cache[w[:-1]] + cache[w[-1:]] for w in marked})
    if not different:
        return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
    found = pa.array([cache[w] for w in different], pa.binary()).take(words.indices)
    ends = np.frombuffer(found.buffers()[1], np.int32)[: len(found) + 1] // 4
    ids = np.frombuffer(found.buffers()[2] or b"", np.uint32)[: ends[-1]]
    return ids, ends[np.searchsorted(begins, places[offsets[1:]])].astype(np.int64)


@lru_cache(maxsize=1)
def _loaded(rules: str) -> tuple:
    """A tokenizer and its known words, kept for the next tasks of a worker."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(rules), {}


def pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` of each piece: its tokens as
    little-endian 32-bit numbers.  ``tokenizer`` is the path of a tokenizer file on the driver."""
    rules = Path(tokenizer).read_text("utf-8")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, cache = _loaded(rules)
        for b in batches:
            for at in range(0, b.num_rows, ROWS):
                part = b.slice(at, ROWS)
                ids, ends = tokens(part.column("text"), model, cache)
                ids = np.insert(ids, ends, CLOSING)
                sizes = np.diff(ends, prepend=0) + 1
                pieces = -(-sizes // length)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                own = np.minimum(sizes[row] - piece * length, length)
                edges = np.r_[0, 4 * np.cumsum(own)].astype(np.int32)
                held = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype("<u4"))])
                columns = [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(piece * length), pa.array(own), held]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    kind = dict(docs.dtypes)["doc_id"]
    docs = docs.select("doc_id", whole(F.col("text")).alias("text"))
    return docs.mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def best_fit(lengths: list[int], room: int) -> list[list[int]]:
    """Pieces (by index) of each sequence: longest first, each into the sequence it
    fills best."""
    bins: list[list[int]] = []
    by_gap: dict[int, list[int]] = defaultdict(list)
    gaps = 0  # bit g is set if a sequence has g places left
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = gaps >> lengths[i]
        if fitting:
            gap = lengths[i] + (fitting & -fitting).bit_length() - 1
            b = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, b = room, len(bins)
            bins.append([])
        bins[b].append(i)
        if gap := gap - lengths[i]:
            by_gap[gap].append(b)
            gaps |= 1 << gap
    return bins


def _exchange(giver: list[int], taker: list[int], gap: int, lengths: list[int]) -> tuple[list[int], list[int]] | None:
    """What to give and what to take back so that the taker grows most: up to two
    pieces for one at most.

    Only different lengths matter, and a sequence holds few of them, however many pieces it has.
    """
    by_length: dict[int, list[int]] = defaultdict(list)
    for i in giver:
        by_length[lengths[i]].append(i)
    own = sorted(by_length)
    back = {lengths[i]: [i] for i in taker} | {0: []}
    sizes = sorted(back)
    best, grown = None, 0
    for k, a in enumerate(own):
        for b in (0, *own[k:]):
            if a == b and len(by_length[a]) < 2:
                continue
            # The least that makes room; for two pieces, one comes back.
            at = bisect_left(sizes, max(a + b - gap, 1 if b else 0))
            if at < len(sizes) and a + b - sizes[at] > grown:
                grown = a + b - sizes[at]
                given = [by_length[a][0]] + ([by_length[b][-1]] if b else [])
                best = given, back[sizes[at]]
    return best


def improve(bins: list[list[int]], lengths: list[int], room: int) -> list[list[int]]:
    """Local search: each exchange raises the sum of squared fills, so it ends.  It
    empties the least full sequence, and stops where no sequence can be saved."""
    fill = [sum(lengths[i] for i in b) for b in bins]
    fewest = -(-sum(fill) // room)
    open_ = sorted((k for k in range(len(bins)) if fill[k] < room), key=lambda k: fill[k])
    used = len(bins)
    while open_ and used > fewest:
        least = open_.pop(0)
        for k in sorted(open_, key=lambda k: -fill[k]):
            while bins[least] and fill[k] < room:
                step = _exchange(bins[least], bins[k], room - fill[k], lengths)
                if not step:
                    break
                given, taken = step
                bins[k] = [i for i in bins[k] if i not in taken] + given
                bins[least] = [i for i in bins[least] if i not in given] + taken
                grown = sum(lengths[i] for i in given) - sum(lengths[i] for i in taken)
                fill[k], fill[least] = fill[k] + grown, fill[least] - grown
        if bins[least]:
            break
        used -= 1
    return [b for b in bins if b]


def _pack(level: int, last: bool, room: int):
    def node(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table["length"].to_pylist()
        bins = improve(best_fit(lengths, room), lengths, room)
        bins.sort(key=lambda b: -sum(lengths[i] for i in b))
        keep, handed = len(bins), 0
        while not last and keep and handed + len(bins[keep - 1]) <= HAND_ON:
            keep -= 1
            handed += len(bins[keep])
        sequence, offset = np.full(len(lengths), -1), np.zeros(len(lengths), np.int64)
        first = (level << 56) | (table["node"][0].as_py() << 20)
        for k, b in enumerate(bins[:keep]):
            sequence[b] = first | k
            offset[b] = np.cumsum([0, *(lengths[i] for i in b[:-1])])
        names = table.schema.names
        for name, values in (("sequence_id", sequence), ("offset", offset)):
            table = table.set_column(names.index(name), name, pa.array(values))
        return table

    return node


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """The pieces of all documents with their tokens, each with its ``sequence_id`` and its
    ``offset`` there."""
    # Repeated rows have equal ids and pieces, so each stored piece gets a number of its own.
    stored = materialize(pieces(docs, tokenizer, length).withColumn("number", F.monotonically_increasing_id()), "pieces")
    rows = stored.drop("ids").withColumns({"sequence_id": F.lit(-1).cast("long"), "offset": F.lit(0).cast("long")})
    placed, level = [], 0
    while True:
        nodes = max(1, -(-rows.count() // NODE))
        node = F.pmod(F.xxhash64("doc_id", "piece", F.lit(level)), F.lit(nodes))
        packed = rows.withColumn("node", node).groupBy("node").applyInArrow(
            _pack(level, nodes == 1, length), rows.withColumn("node", node).schema)
        packed = materialize(packed.drop("node"), "packed")
        placed.append(packed.where("sequence_id >= 0"))
        if nodes == 1:
            break
        rows, level = packed.where("sequence_id < 0"), level + 1
    result = placed[0]
    for more in placed[1:]:
        result = result.union(more)
    return result.join(stored.select("number", "ids"), "number").drop("number")
