"""Toxicity by a bidirectional gated recurrent network over words.

A word enters as an embedding of its own and the mean embedding of its character
n-grams, both found by hash.  Two gated recurrent layers read a window of words from
either end, attention pools their states, and a logistic output scores the window.
Texts are read whole, in windows that overlap by an eighth.

A document's score combines its windows: a logistic model of their mean and their
highest output.  Its two weights are fitted on labelled documents that the network
was not trained on.  Training runs on the driver over a bounded sample of labelled
documents (``SAMPLE`` of each class, of ``LONGEST`` characters at most); scoring runs
on the cluster over everything.

Null and empty texts have one empty window.  Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actuaria.llm.text import byte_words, packed, wider

SAMPLE = 2500
LONGEST = 200_000
WINDOW = 64
STEP = 56
WORDS, GRAMS = 1 << 15, 1 << 15
SIZE, HIDDEN = 16, 12
PER_TEXT = 10
LEAST_STEPS = 100
GRAM_LENGTHS = (3, 5)
PART = 24
CACHED = 1 << 17
ODD = np.uint32(0x9E3779B1)


def parts(text: str | None) -> list[bytes]:
    """Lower-case words; one of over ``PART`` bytes is several in a row."""
    words = byte_words(text.lower()) if text else []
    if max(map(len, words), default=0) <= PART:
        return words
    return [w[k : k + PART] for w in words for k in range(0, len(w), PART)]


def windows(n: int) -> range:
    """Where the windows of a text of ``n`` words start."""
    return range(0, max(n - (WINDOW - STEP), 1), STEP)


def hashed(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its embedding's number; then the numbers of all n-grams, word by
    word, and how many each word has.  A word has one byte at least."""
    wide = PART + 2
    marked = np.array([b"<" + w + b">" for w in words], f"S{wide}").view(np.uint8).reshape(-1, wide)
    length = np.array([len(w) + 2 for w in words])
    codes = marked.astype(np.uint32) + 1
    whole, value = np.zeros(len(words), np.uint32), codes
    for k in range(wide):
        whole = whole * ODD + codes[:, k]
    number, valid = [], []
    for n in range(2, max(GRAM_LENGTHS) + 1):
        value = value[:, : wide - n + 1] * ODD + codes[:, n - 1 :]
        if n in GRAM_LENGTHS:
            number.append(((value ^ (value >> np.uint32(15))) * ODD >> np.uint32(12)).astype(np.int64) % GRAMS)
            valid.append(np.arange(wide - n + 1) + n <= length[:, None])
    valid = np.concatenate(valid, axis=1)
    word = ((whole ^ (whole >> np.uint32(15))) * ODD >> np.uint32(12)).astype(np.int64) % WORDS
    return word, np.concatenate(number, axis=1)[valid], valid.sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _sums(n: int, at: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Values summed by their row's number among ``n``."""
    out = np.zeros((n, values.shape[1]), values.dtype)
    order = np.argsort(at, kind="stable")
    which, first = np.unique(at[order], return_index=True)
    out[which] = np.add.reduceat(values[order], first, axis=0)
    return out


class Network:
    """Weights by name; the first axis of ``into``, ``bias`` and ``back`` is the direction.

    Gates are straight lines cut at 0 and 1, and states x / (1 + |x|), which numpy
    computes several times faster than exponentials."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.w = {
            "words": draw(0.1, WORDS, SIZE), "grams": draw(0.1, GRAMS, SIZE),
            "into": draw(0.2, 2, SIZE, 3 * HIDDEN), "bias": draw(0.0, 2, 1, 3 * HIDDEN), "back": draw(0.1, 2, HIDDEN, 3 * HIDDEN),
            "look": draw(0.1, 2 * HIDDEN), "out": draw(0.3, 2 * HIDDEN), "base": draw(0.0, 1),
        }
        self.w["bias"][..., : 2 * HIDDEN] = 0.5

    def embed(self, word: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(self.w["grams"][grams], np.cumsum(counts) - counts, axis=0)
        return self.w["words"][word] + sums / np.sqrt(counts, dtype=np.float32)[:, None]

    def inputs(self, embedded: np.ndarray) -> np.ndarray:
        """What each word adds to the gates, for both directions."""
        return embedded @ self.w["into"] + self.w["bias"]

    def _read(self, gates: np.ndarray, back: np.ndarray, ids: np.ndarray, steps: list | None) -> np.ndarray:
        """States after each column of ``ids``; -1 is no word and changes nothing."""
        h = HIDDEN
        state = np.zeros((len(ids), h), gates.dtype)
        states = np.zeros((ids.shape[1], len(ids), h), gates.dtype)
        for t, own in enumerate(ids.T):
            x, b = gates.take(own, axis=0), state @ back
            zr = np.minimum(np.maximum(x[:, : 2 * h] + b[:, : 2 * h], 0), 1)
            z, r = zr[:, :h], zr[:, h:]
            new = x[:, 2 * h :] + r * b[:, 2 * h :]
            new /= 1 + np.abs(new)
            if steps is not None:
                steps.append((state, z, r, new, b[:, 2 * h :]))
            after = new + z * (state - new)
            state = after if own.min() >= 0 else np.where(own[:, None] >= 0, after, state)
            states[t] = state
        return states

    def _unread(self, back: np.ndarray, ids: np.ndarray, steps: list, by_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients by ``back`` and by the inputs of each step."""
        h = HIDDEN
        by_back, by_state, by_inputs = np.zeros_like(back), np.zeros_like(by_states[0]), []
        for t in range(len(steps) - 1, -1, -1):
            before, z, r, new, b = steps[t]
            by_state = by_state + by_states[t]
            own = by_state * (ids[:, t, None] >= 0)
            by_new = own * (1 - z) * (1 - np.abs(new)) ** 2
            by_z = own * (before - new) * ((z > 0) & (z < 1))
            by_r = by_new * b * ((r > 0) & (r < 1))
            by_b = np.concatenate([by_z, by_r, by_new * r], axis=1)
            by_back += before.T @ by_b
            by_state = by_state - own + own * z + by_b @ back.T
            by_inputs.append(np.concatenate([by_z, by_r, by_new], axis=1))
        return by_back, np.stack(by_inputs[::-1])

    def forward(self, gates: np.ndarray, ids: np.ndarray, keep: bool = False):
        """Outputs of windows of words, given as rows of ``gates``."""
        steps = ([], []) if keep else (None, None)
        there = self._read(gates[0], self.w["back"][0], ids, steps[0])
        back = self._read(gates[1], self.w["back"][1], ids[:, ::-1], steps[1])
        at = np.concatenate([there, back[::-1]], axis=2)
        look = np.where((ids >= 0).T, (at.reshape(-1, 2 * HIDDEN) @ self.w["look"]).reshape(at.shape[:2]), np.float32(-1e9))
        look = np.exp(look - look.max(axis=0))
        look /= look.sum(axis=0)
        pooled = (look[..., None] * at).sum(axis=0)
        score = pooled @ self.w["out"] + self.w["base"]
        return (score, (steps, at, look, pooled)) if keep else score

    def gradients(self, gates: np.ndarray, ids: np.ndarray, kept: tuple, by_score: np.ndarray) -> tuple[dict, np.ndarray]:
        """Of the loss, by the weights above the inputs, and by ``gates``."""
        steps, at, look, pooled = kept
        h = HIDDEN
        by_pooled = by_score[:, None] * self.w["out"]
        by_look = (at * by_pooled).sum(axis=2)
        by_look = look * (by_look - (look * by_look).sum(axis=0))
        by_at = look[..., None] * by_pooled + by_look[..., None] * self.w["look"]
        g = {"out": pooled.T @ by_score, "base": by_score.sum(keepdims=True), "look": (by_look[..., None] * at).sum(axis=(0, 1))}
        sides = [(ids, by_at[..., :h]), (ids[:, ::-1], by_at[::-1, :, h:])]
        found = [self._unread(self.w["back"][d], own, steps[d], by) for d, (own, by) in enumerate(sides)]
        g["back"] = np.stack([f[0] for f in found])
        by_gates = []
        for (own, _), (_, by) in zip(sides, found):
            real = own.T >= 0
            by_gates.append(_sums(gates.shape[1], own.T[real], by[real]) if real.any() else np.zeros_like(gates[0]))
        return g, np.stack(by_gates)


def train(texts: list[str | None], labels: np.ndarray, epochs: int = 5, batch: int = 384, rate: float = 0.015, seed: int = 0) -> Network:
    """A network fitted to windows, each labelled as its text is: all of a short text,
    ``PER_TEXT`` drawn from a long one."""
    net, rng = Network(seed), np.random.default_rng(seed)
    number: dict[bytes, int] = {}
    rows, target = [], []
    for text, label in zip(texts, labels):
        ids = [number.setdefault(w, len(number)) for w in parts(text)]
        starts = windows(len(ids))
        for at in rng.choice(starts, PER_TEXT, replace=False) if len(starts) > PER_TEXT else starts:
            own = ids[at : at + WINDOW]
            rows.append(own + [-1] * (WINDOW - len(own)))
            target.append(label)
    ids, target = np.array(rows), np.array(target, np.float32)
    word, grams, counts = hashed(list(number) or [b"-"])
    starts = np.cumsum(counts) - counts
    weight = np.where(target > 0, 0.5 / max(target.mean(), 1e-6), 0.5 / max(1 - target.mean(), 1e-6)).astype(np.float32)
    first, second = ({k: np.zeros_like(v) for k, v in net.w.items()} for _ in range(2))
    # A small sample is taken in smaller steps, or it would be left after a few of them.
    batch = min(batch, max(32, len(ids) // 20))
    epochs = max(epochs, -(-LEAST_STEPS // -(-len(ids) // batch)))
    step, total = 0, epochs * -(-len(ids) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(ids))
        for at in range(0, len(order), batch):
            own = order[at : at + batch]
            used, local = np.unique(ids[own], return_inverse=True)
            local = local.reshape(len(own), WINDOW) - int(used[0] < 0)
            used = used[used >= 0] if (used >= 0).any() else np.array([0])
            gram_counts = counts[used]
            own_grams = grams[np.repeat(starts[used] - np.cumsum(gram_counts) + gram_counts, gram_counts) + np.arange(gram_counts.sum())]
            embedded = net.embed(word[used], own_grams, gram_counts)
            gates = net.inputs(embedded)
            score, kept = net.forward(gates, local, keep=True)
            by_score = (weight[own] * (_sigmoid(score) - target[own]) / len(own)).astype(np.float32)
            g, by_gates = net.gradients(gates, local, kept, by_score)
            g["into"], g["bias"] = embedded.T @ by_gates, by_gates.sum(axis=1, keepdims=True)
            by_word = (by_gates @ net.w["into"].transpose(0, 2, 1)).sum(axis=0)
            g["words"] = _sums(WORDS, word[used], by_word)
            g["grams"] = _sums(GRAMS, own_grams, np.repeat(by_word / np.sqrt(gram_counts, dtype=np.float32)[:, None], gram_counts, axis=0))
            step += 1
            now = rate * (1 - step / (total + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, v in g.items():
                first[k] += 0.1 * (v - first[k])
                second[k] += 0.001 * (v * v - second[k])
                net.w[k] -= (now * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)
    return net


class Scorer:
    """A trained network and the weights that combine a document's windows."""

    def __init__(self, net: Network, combine: np.ndarray):
        self.net, self.combine = net, combine
        self.number: dict[bytes, int] = {}
        self.gates = np.zeros((2, CACHED, 3 * HIDDEN), np.float32)

    def _look_up(self, texts: list[list[bytes]]) -> None:
        new = list({w for t in texts for w in t if w not in self.number})
        if len(self.number) + len(new) > self.gates.shape[1]:
            self.number, new = {}, list({w for t in texts for w in t})
            if len(new) > self.gates.shape[1]:
                self.gates = np.zeros((2, len(new), 3 * HIDDEN), np.float32)
        for k in range(0, len(new), 4096):
            part, at = new[k : k + 4096], len(self.number)
            self.gates[:, at : at + len(part)] = self.net.inputs(self.net.embed(*hashed(part)))
            self.number.update(zip(part, range(at, at + len(part))))

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: 1, the mean and the highest output of its windows."""
        split = [parts(t) for t in texts]
        self._look_up([*split, [b"-"]])
        counts = [len(windows(len(t))) for t in split]
        ids = np.full((sum(counts), WINDOW), -1)
        row = 0
        for t in split:
            own = np.fromiter(map(self.number.__getitem__, t), np.int64, len(t))
            for at in windows(len(t)):
                ids[row, : len(own[at : at + WINDOW])] = own[at : at + WINDOW]
                row += 1
        outputs = np.concatenate([np.clip(self.net.forward(self.gates, ids[k : k + 2048]), -8, 8) for k in range(0, len(ids), 2048)])
        starts = np.cumsum([0, *counts[:-1]])
        return np.stack([np.ones(len(texts)), np.add.reduceat(outputs, starts) / counts, np.maximum.reduceat(outputs, starts)], axis=1)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return _sigmoid(self.features(texts) @ self.combine) if texts else np.zeros(0)


def fit(texts: list[str | None], labels: np.ndarray, seed: int = 0) -> Scorer:
    """Every fifth text is kept from the network, to fit how windows combine."""
    apart = np.arange(len(texts)) % 5 == 4
    scorer = Scorer(train([t for t, a in zip(texts, apart) if not a], labels[~apart], seed=seed), np.array([0.0, 1.0, 0.0]))
    if len(set(labels[apart])) < 2:
        return scorer
    rest = [t for t, a in zip(texts, apart) if a]
    x = np.concatenate([scorer.features(rest[k : k + 256]) for k in range(0, len(rest), 256)])
    y, w = labels[apart], np.zeros(3)
    for _ in range(30):
        p = _sigmoid(x @ w)
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.05 * np.eye(3), x.T @ (y - p) - 0.05 * w)
    scorer.combine = w
    return scorer


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, seed: int = 0) -> Scorer:
    """A scorer fitted on up to ``sample`` documents of each class.  ``labels`` has doc_id
    and toxic (0 or 1).  Without labelled documents every score is 0.5."""
    first = F.xxhash64("doc_id", F.lit(seed))
    chosen = [labels.where(F.col("toxic") == k).select("doc_id", "toxic").orderBy(first, "doc_id").limit(sample) for k in (0, 1)]
    # At most twice the sample, so small enough to send to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = rows.where(F.coalesce(F.length("text"), F.lit(0)) <= LONGEST).select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["toxic"], r["text"] or ""))
    if not rows:
        return Scorer(Network(seed), np.zeros(3))
    rows = [rows[k] for k in np.random.default_rng(seed).permutation(len(rows))]
    return fit([r["text"] for r in rows], np.array([r["toxic"] for r in rows], float), seed)


def rate(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``row`` (the document) and ``score``, the probability that it is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast((scorer.net, scorer.combine))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Scorer(*shared.value)
        for b in batches:
            for at in range(0, b.num_rows, 256):
                part = b.slice(at, 256)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(own.score(part.column("text").to_pylist()))], ["row", "score"])

    rows = packed(docs, "text").withColumn("text", F.col("text").cast("string"))
    return rows.mapInArrow(scores, wider(rows.select("row"), "score double"))
