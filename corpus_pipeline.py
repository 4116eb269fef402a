"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept and returns documents with the same
columns; the last returns their tokens and the places of these in sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.llm import credentials, mixing, packing, quality, simhash
from actuaria.session import materialize


def reject_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that fail a quality rule go."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash.keep_first(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Secrets are replaced by a mark; the documents stay."""
    clean = credentials.redact(docs)
    if "n_chars" not in clean.columns:
        return clean
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast(clean.schema["n_chars"].dataType), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    return mixing.take(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents' tokens (``ids``, with a checksum) and their places in training sequences.
    TOKENIZER_DIR names the folder of tokenizer files."""
    packed = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality rules", reject_poor),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
