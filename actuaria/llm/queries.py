"""Each operator over a folder's whole tables, with its results as small columns:
ids, counts, scores and digests instead of texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.llm import credentials, fit, mixing, packing, passages, quality, simhash, subwords, toxicity, vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix to target weights takes."""
    return mixing.mix(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document reads like those labelled good than like the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    # Labels grow with the documents, so the join is planned for many from the start.
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id").hint("merge")
    rated = fit.score(docs, good)
    return rated.select("row.doc_id", "n_words", "target_loss", "background_loss", "score")


def removed_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses and keeps when repeated passages go."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    return passages.remove_repeats(docs).select("row.doc_id", "n_words", "n_removed", kept)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model that has not seen the held-out third."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = lambda doc_id: F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
    scorer = toxicity.learn(docs, _table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    rated = toxicity.rate(docs, scorer).select("row.doc_id", "score")
    return rated.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with the same label and nearly the same direction."""
    return vectors.near_duplicates(_table(spark, folder, "embeddings"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in each document."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def known(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = credentials.scan(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "row.doc_id", known("assign"), known("access"), known("hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and groups of near-duplicate documents."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and failed rules of each document, and whether it may stay."""
    found = quality.ledger(_table(spark, folder, "documents").select("doc_id", "text"))
    promised = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    more = [c for c in quality.MEASURES if c not in promised]
    return found.select("row.doc_id", *promised, (~quality.passes(1)).alias("base_failed"), quality.passes(2).alias("kept"), "failed", *more)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens.  The environment
    variable TOKENIZER_DIR names the folder of tokenizer files."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(_table(spark, folder, "documents"), tokenizer)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def subword_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many SentencePiece tokens each text has, which, and what they spell.  The
    environment variable TOKENIZER_DIR names the folder of tokenizer files."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encode, decode = subwords.encoder(model), subwords.decoder(model)
    encoded = _table(spark, folder, "documents").select("doc_id", encode(F.col("text")).alias("ids"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"), digest(decode(F.col("ids"))).alias("decoded_sha256"),
    )
