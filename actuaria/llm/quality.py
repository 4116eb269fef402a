"""Quality rules as a ledger of bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one integer whose bit k is set if rule k failed.  A policy is a versioned
choice of rules, that is a mask: applying another policy, or asking what a
rule rejects that no other does, reads the ledger and never the texts again.

Null and empty texts have no words and fail ``few_words``.  Repeated rows are
judged alike.  An empty table gives an empty ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actuaria.llm.text import SPACES, packed, whole, words

WINDOW = 8
SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

# Rules in the order of their bits; each is the condition under which it fails.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "mostly_symbols": "2 * n_symbols > word_chars",
    "repeated_lines": "n_lines >= 10 and 10 * n_dup_lines > 7 * n_lines",
    "endless_words": "word_chars > 40 * n_words",
    "single_letters": "10 * word_chars < 15 * n_words",
}

# Versions of the policy; a published version never changes.
POLICIES = {
    1: ("few_words", "repeated_passages"),
    2: tuple(RULES),
}


def policy_mask(version: int) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also inside lambdas."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a window whose hash occurs twice or more."""

    def starts(ordered: Column) -> Column:
        again = lambda x, i: (x["h"] == F.get(ordered, i - 1)["h"]) | (x["h"] == F.get(ordered, i + 1)["h"])
        return F.sort_array(F.transform(F.filter(ordered, again), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        until_next = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(until_next, F.lit(0), lambda total, x: total + x)

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(some, _bind(_bind(ordered, starts), covered)).otherwise(0)


def _windows(w: Column) -> Column:
    """One hash for each window of ``WINDOW`` (8) words, built by joining the
    hashes of neighbours at distances 1, 2 and 4."""

    def joined(far: int):
        return lambda h: F.zip_with(h, F.slice(h, far + 1, F.size(h)), lambda a, b: F.xxhash64(a, b))

    hashes = F.transform(w, lambda x: F.xxhash64(x))
    for far in (1, 2, 4):
        hashes = _bind(hashes, joined(far))
    return F.slice(hashes, 1, F.greatest(F.size(w) - (WINDOW - 1), F.lit(0)))


def measure(docs: DataFrame) -> DataFrame:
    """``row`` (the document) and its measurements, all from built-in functions."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return (
        packed(docs, "text").withColumn("text", whole(text))
        .select("row", "text", words(text).alias("words"), lines.alias("lines"))
        .select(
            "row", F.size("words").alias("n_words"),
            F.length(_without(text, SPACES)).alias("word_chars"), (F.length(text) - F.length(_without(text, SYMBOLS))).alias("n_symbols"),
            F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            _windows(F.col("words")).alias("windows"),
        )
        .withColumn("n_repeat_words", _repeated_words(F.col("windows")))
        .select("row", *[F.col(m).cast("long").alias(m) for m in MEASURES])
    )


def ledger(docs: DataFrame) -> DataFrame:
    """``row``, the measurements and ``failed``, the bits of the failed rules."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(0) for k, rule in enumerate(RULES.values())]
    failed = sum(bits[1:], bits[0]).cast("long")
    return measure(docs).withColumn("failed", failed)


def passes(version: int) -> Column:
    """Whether a row of the ledger passes a version of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(version))) == 0


def keep_good(docs: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """The documents that pass the policy, with their own columns."""
    return ledger(docs).where(passes(version)).select("row.*")


def ablation(rows: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """Per rule of a policy: how many documents fail it (``n_failed``) and how
    many would be kept without it (``n_only_this``).  The ledger is first
    counted per set of failed rules, of which there are few."""
    mask, names = policy_mask(version), list(RULES)
    sets = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[version]]))
    return (
        sets.select("failed", "count", rules.alias("r")).groupBy("r.rule")
        .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
             F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this"))
    )
