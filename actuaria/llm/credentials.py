"""Secrets in texts: known forms, and strings too random to be writing.

Known forms are found by pattern.  Every other run of 20 or more characters of
the usual encodings goes through a battery of randomness tests for the encoding
that its characters suggest:

* chi-squared: are the encoding's characters used equally often?
* runs: do values above and below the middle alternate as often as by chance?
* serial correlation: is a value unrelated to the one before it?

A run that no test refutes may still be too short to tell.  Its evidence is the
likelihood ratio of "drawn at random from the encoding" against "written like
the rest of this text".  The rest is what stands outside all long runs, so that keys
don't make each other look ordinary; the shares of usual writing stand in where a
text has little else.  If the run is ordinary, the ratio has mean 1 at most at
every length, so short runs can't reach a high one by luck.  The ratios of a
text are cut by the Benjamini-Hochberg rule for such evidence (an e-value), which
holds the expected share of false finds below ``FALSE_SHARE``.

Null and empty texts have no spans.  Repeated rows get equal results.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from math import erfc, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actuaria.llm.text import packed, wider

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Of all runs of hex digits only those of 24 or more count.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}")
LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}")
DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = [
    DIGITS + "abcdef",
    DIGITS + "ABCDEF",
    LOWER.upper() + "234567",
    LOWER.upper() + LOWER + DIGITS,
    LOWER.upper() + LOWER + DIGITS + "+/",
    LOWER.upper() + LOWER + DIGITS + "-_",
]
REFUTED = 0.001
FALSE_SHARE = 0.001
# Small letters of usual writing, in 10,000; it has few capitals, digits and marks.
LETTERS = (817, 149, 278, 425, 1270, 223, 202, 609, 697, 15, 77, 403, 241, 675, 751, 193, 10, 599, 633, 906, 276, 98, 236, 15, 197, 7)
USUAL_WEIGHT = 256
# The share of characters that can't stand in a run, such as spaces.
BREAKS = 0.2


def _usual_counts() -> np.ndarray:
    """Characters of runs, as often as ``USUAL_WEIGHT`` characters of usual writing have them."""
    shares = np.zeros(256)
    letters = np.array(LETTERS) / sum(LETTERS)
    for characters, own in ((LOWER, 0.95 * letters), (LOWER.upper(), 0.015 * letters + 0.015 / 26), (DIGITS, 0.001), ("+/_-", 0.0025)):
        shares[[ord(c) for c in characters]] = own
    return USUAL_WEIGHT * shares / shares.sum()


USUAL = _usual_counts()


def _value_tables() -> list[np.ndarray]:
    tables = []
    for characters in ENCODINGS:
        table = np.full(128, -1)
        table[[ord(c) for c in characters]] = range(len(characters))
        tables.append(table)
    return tables


VALUES = _value_tables()


def _two_sided(z: float) -> float:
    return erfc(abs(z) / sqrt(2))


def battery(values: np.ndarray, size: int) -> float:
    """The smallest p-value of the three tests, times three, under the
    hypothesis that ``values`` are drawn evenly from ``range(size)``."""
    n = len(values)
    counts = np.bincount(values, minlength=size)
    chi = float((counts**2).sum()) * size / n - n
    free = size - 1
    # Wilson and Hilferty: the cube root of chi-squared is nearly normal.
    z = ((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / sqrt(2 / (9 * free))
    uniform = erfc(z / sqrt(2)) / 2

    above = values >= size // 2
    high = int(above.sum())
    low = n - high
    if not high or not low:
        return 0.0
    runs = 1 + int((above[1:] != above[:-1]).sum())
    mean = 1 + 2 * high * low / n
    variance = (mean - 1) * (mean - 2) / (n - 1)
    alternating = _two_sided((runs - mean) / sqrt(variance)) if variance > 0 else 1.0

    off = values - values.mean()
    serial = float((off[1:] * off[:-1]).sum() / (off**2).sum())
    unrelated = _two_sided((serial + 1 / n) * sqrt(n))
    return min(1.0, 3 * min(uniform, alternating, unrelated))


def _evidence(run: bytes, written: np.ndarray) -> float:
    """Log likelihood ratio of a random string against ordinary writing, or
    minus infinity if it isn't random.  ``written``: the log share of each
    character in ordinary writing."""
    codes = np.frombuffer(run.rstrip(b"="), np.uint8)
    if run[:1].isdigit() and run.isdigit():
        return -np.inf
    for table, characters in zip(VALUES, ENCODINGS, strict=True):
        values = table[codes]
        if (values >= 0).all():
            if battery(values, len(characters)) < REFUTED:
                return -np.inf
            # These shares are of sets of characters, not of their order.
            return -len(codes) * log(len(characters)) - float(written[codes].sum())
    return -np.inf


def random_spans(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs outside the taken spans that are random, by position."""
    # Taken spans as steps: a run is free if none is open at its start and none starts inside.
    opened, closed = sorted(a for a, _ in taken), sorted(b for _, b in taken)
    runs = [m.span() for m in CANDIDATE.finditer(text)]
    runs = [(a, b) for a, b in runs if bisect_left(opened, b) == bisect_right(closed, a)]
    if not runs:
        return []
    rest = np.frombuffer(LONG.sub("", text).encode("utf-8", "surrogatepass"), np.uint8)
    # The breaks' share is fixed, or those of a list of names would make every name look rare.
    counts = np.where(USUAL > 0, np.bincount(rest, minlength=256) + USUAL, 1.0)
    written = np.log((1 - BREAKS) * counts / counts[USUAL > 0].sum())
    found = sorted(((_evidence(text[a:b].encode(), written), a, b) for a, b in runs), reverse=True)
    keep = max((k for k, (e, _, _) in enumerate(found, 1) if e >= log(len(found) / (k * FALSE_SHARE))), default=0)
    return sorted((a, b) for _, a, b in found[:keep])


def find(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each span, sorted; kinds by their place in ``KINDS``."""
    if not text:
        return []
    spans = []
    low = text.lower()
    if any(name in low for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans += [(a, 3, b) for a, b in random_spans(text, [(a, b) for a, _, b in spans])]
    return sorted(spans)


def scan(docs: DataFrame) -> DataFrame:
    """``row`` (the document) and ``spans``: an array of kind, start and end in
    code points, by start."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": z} for a, k, z in find(t.as_py())] for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("row"), pa.array(found, kind)], ["row", "spans"])

    docs = packed(docs, "text")
    return docs.mapInArrow(spans, wider(docs.select("row"), "spans array<struct<kind:string,start:bigint,end:bigint>>"))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every span replaced by ``mark``; overlapping spans
    become one mark.  Null texts stay null, and clean texts as they are."""
    columns = docs.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = []
            for t in b.column("text"):
                text, out, at = t.as_py(), [], 0
                for a, _, z in find(text):
                    if a >= at:
                        out += [text[at:a], mark]
                    at = max(at, z)
                texts.append("".join([*out, text[at:]]) if out else text)
            yield b.set_column(b.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return docs.withColumn("text", F.col("text").cast("string")).mapInArrow(clean, docs.withColumn("text", F.col("text").cast("string")).schema).select(*columns)
