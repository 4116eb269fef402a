"""SentencePiece tokens of texts, and texts of tokens.

Encoding starts from single characters and merges the pair of neighbours whose
piece ranks first, the leftmost on ties, until no two neighbours form a piece.
All new words of a batch are merged together: their symbols lie in one array, and
each round finds every word's best rank, merges its pairs of that rank from the
left, and drops what is finished.  A text is cut into words wherever no piece of the
vocabulary holds the two characters side by side, so the cuts change no token.

``encoder`` and ``decoder`` make column functions for models of merged pieces with
byte fallback that leave texts as they are.  Null and empty texts have no tokens;
null numbers stand for nothing.  Equal texts have equal tokens.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from actuaria.llm.text import whole

MARK = "▁"  # how pieces write a space
CACHED = 1 << 19
ROWS = 1024
NONE = np.int32(1 << 30)


class Pieces:
    """A model's vocabulary, its merges and the words met so far."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        read = SentencePieceProcessor(model_proto=model)
        self.size = n = read.get_piece_size()
        kinds = {k: [i for i in range(n) if is_kind(i)] for k, is_kind in (("byte", read.is_byte), ("control", read.is_control), ("unknown", read.is_unknown))}
        if len(kinds["byte"]) != 256 or read.normalize("ﬁ  A ") != f"{MARK}ﬁ{MARK * 2}A{MARK}" or any(map(read.is_unused, range(n))):
            raise ValueError("only models with byte fallback that leave texts as they are can be used")
        special = set().union(*kinds.values())
        self.bytes_ = np.array(kinds["byte"], np.int32)
        own = {read.id_to_piece(i).replace(MARK, " "): i for i in range(n) if i not in special}

        # Characters without a piece have numbers behind those of the pieces.
        self.first = np.arange(n, n + 0x110000, dtype=np.int32)
        for piece, i in own.items():
            if len(piece) == 1:
                self.first[ord(piece)] = i
        number = lambda s: int(self.first[ord(s)]) if len(s) == 1 else own.get(s)
        scores = np.array([read.get_score(i) for i in range(n)])
        rank = np.unique(-scores, return_inverse=True)[1]
        halves = [(number(p[:k]), number(p[k:]), rank[i], i) for p, i in own.items() for k in range(1, len(p))]
        pairs = np.array([h for h in halves if h[0] is not None and h[1] is not None], np.int64).reshape(-1, 4)
        keys = self._key(pairs[:, 0], pairs[:, 1])
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], pairs[order, 2].astype(np.int32), pairs[order, 3].astype(np.int32)

        # Which bytes stand side by side in some piece or character.
        self.joint = np.zeros((256, 256), bool)
        self.joint[:, 0x80:0xC0] = True
        for piece in own:
            b = np.frombuffer(piece.encode(), np.uint8)
            self.joint[b[:-1], b[1:]] = True

        texts = {i: p.encode() for p, i in own.items()} | {i: bytes([b]) for b, i in enumerate(kinds["byte"])}
        texts |= {i: b"" for i in kinds["control"]} | {i: read.decode([i]).encode() for i in kinds["unknown"]}
        self.texts = pa.array([texts[i] for i in range(n)], pa.binary())
        self.known: dict[bytes, bytes] = {}

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.size + 0x110000) + right

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and number of the piece that two neighbours form."""
        keys = self._key(left, right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NONE), self.merged[at]

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of words, lying one behind the other, after all merges, and how many
        each word has."""
        word = np.repeat(np.arange(len(lengths)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = [(word[:0], symbols[:0])]
        best = np.full(len(symbols), NONE)  # of each symbol with the next of its word
        inside = np.flatnonzero(word[1:] == word[:-1])
        best[inside] = self._pair(symbols[inside], symbols[inside + 1])[0]
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            lowest = np.repeat(np.minimum.reduceat(best, starts), sizes)
            ended = lowest == NONE
            if ended.any():
                done.append((word[ended], symbols[ended]))
                word, symbols, best, lowest = (x[~ended] for x in (word, symbols, best, lowest))
                if not len(symbols):
                    break
            # Of pairs that overlap, every second one, from the left.
            at = np.flatnonzero(best == lowest)
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) > 1], np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            piece = self._pair(symbols[at], symbols[at + 1])[1]

            # The new piece's pairs with its neighbours at that moment: what lies left
            # is merged already, what lies right is not.
            follows = np.r_[False, (np.diff(at) == 2) & (word[at[1:]] == word[at[:-1]])]
            before = np.where(follows, at - 2, at - 1)
            has_left = (before >= 0) & (word[before] == word[at])
            left = np.where(follows, np.r_[0, piece[:-1]], symbols[before])
            left_rank = np.where(has_left, self._pair(left, piece)[0], NONE)
            after = np.minimum(at + 2, len(word) - 1)
            has_right = (at + 2 < len(word)) & (word[after] == word[at])
            right_rank = np.where(has_right, self._pair(piece, symbols[after])[0], NONE)

            # Where such a pair ranks first, it comes before the word's further pairs.
            early = np.minimum(left_rank, right_rank) <= lowest[at]
            count = np.cumsum(early) - early
            new_word = np.r_[True, word[at[1:]] != word[at[:-1]]]
            keep = count == count[np.maximum.accumulate(np.where(new_word, np.arange(len(at)), 0))]
            at, piece, before, has_left, left_rank, right_rank = (x[keep] for x in (at, piece, before, has_left, left_rank, right_rank))
            symbols[at], best[at] = piece, right_rank
            best[before[has_left]] = left_rank[has_left]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            word, symbols, best = word[stay], symbols[stay], best[stay]
        word, symbols = (np.concatenate(x) for x in zip(*done))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))

    def _learn(self, words: list[bytes]) -> None:
        """Adds the tokens of new words, as 32-bit numbers, to the known ones."""
        texts = [w.decode("utf-8", "replace") for w in words]
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
        symbols, counts = self.merge(self.first[codes], np.fromiter(map(len, texts), np.int64, len(texts)))
        # Characters without a piece are written as their bytes.
        alone = symbols >= self.size
        spelt = [chr(c).encode() for c in (symbols[alone] - self.size).tolist()]
        widths = np.ones(len(symbols), np.int64)
        widths[alone] = [len(s) for s in spelt]
        ids = np.repeat(symbols, widths)
        ids[np.repeat(alone, widths)] = self.bytes_[np.frombuffer(b"".join(spelt), np.uint8)]
        ends = np.r_[0, np.cumsum(widths)][np.r_[0, np.cumsum(counts)]]
        self.known.update(zip(words, (ids[a:z].tobytes() for a, z in zip(ends.tolist(), ends[1:].tolist()))))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token numbers of texts in which a space marks the start."""
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        if not len(data):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        cut = np.r_[True, ~self.joint[data[:-1], data[1:]]]
        cut[offsets[offsets < len(data)]] = True
        starts = np.r_[np.flatnonzero(cut), len(data)].astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED:
            self.known.clear()
        if new := [w for w in different if w not in self.known]:
            self._learn(new)
        found = pa.array([self.known[w] for w in different], pa.binary()).take(words.indices)
        ends = np.frombuffer(found.buffers()[1], np.int32)[: len(found) + 1] // 4
        ids = np.frombuffer(found.buffers()[2], np.int32)[: ends[-1]]
        return pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(starts, offsets)]), pa.array(ids))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of token numbers, with the mark of the start."""
        if ids.flatten().null_count or ids.null_count:
            ids = pa.array([[i for i in own or [] if i is not None] for own in ids.to_pylist()], ids.type)
        ends = np.asarray(ids.offsets) - ids.offsets[0].as_py()
        parts = self.texts.take(ids.flatten())
        ends = np.frombuffer(parts.buffers()[1], np.int32)[ends]
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), parts.buffers()[2]])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that are no characters
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


@lru_cache(maxsize=1)
def loaded(model: bytes) -> Pieces:
    """A model's pieces, kept for the next tasks of a worker."""
    return Pieces(model)


def encoder(path: str) -> Callable[[Column], Column]:
    """From a column of texts to the tokens' numbers.  ``path`` is the model's file on the
    driver."""
    model = Path(path).read_bytes()

    @F.arrow_udf("array<int>")
    def tokens(texts: pa.Array) -> pa.Array:
        pieces = loaded(model)
        return pa.concat_arrays([pieces.encode(texts.slice(at, ROWS)) for at in range(0, max(1, len(texts)), ROWS)])

    def encode(text: Column) -> Column:
        spaced = F.replace(whole(text), F.lit(MARK), F.lit(" "))
        return tokens(F.when(spaced == "", "").otherwise(F.concat(F.lit(" "), spaced)))

    return encode


def decoder(path: str) -> Callable[[Column], Column]:
    """From a column of tokens' numbers to the texts that they spell."""
    model = Path(path).read_bytes()

    @F.arrow_udf("string")
    def spell(ids: pa.Array) -> pa.Array:
        return loaded(model).decode(ids)

    return lambda ids: F.regexp_replace(spell(ids), "^ ", "")
