"""What a word is, as Spark columns and as Python bytes.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Null texts have no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPACES = " \t\n\x0b\x0c\r"
BREAK = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def whole(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    return F.array_remove(F.split(whole(text), BREAK), "")


def word_count(text: Column) -> Column:
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def byte_words(text: str | None) -> list[bytes]:
    """The same words as UTF-8.  ``bytes.split`` breaks at exactly these six
    characters, unlike ``str.split``."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def packed(docs, *needed: str):
    """Rows as one struct column ``row`` beside the needed columns, so that an
    operator's own column names never meet those of the caller's table."""
    return docs.select(F.struct("*").alias("row"), *[F.col(c).alias(c) for c in needed])


def wider(docs, more: str) -> StructType:
    """The schema of a table with more columns behind its own."""
    return StructType(docs.schema.fields + StructType.fromDDL(more).fields)


def word_hashes(text: Column) -> Column:
    """One 64-bit number for each word."""
    return F.transform(words(text), lambda x: F.xxhash64(x))
