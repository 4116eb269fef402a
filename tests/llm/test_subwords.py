"""Tokens and texts against the sentencepiece library's own, on invented texts."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from actuaria.llm.subwords import Pieces, decoder, encoder

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
LETTERS = ["ab", "abc ", "aeioubcdt ", "  a", "01e=", "▁ a\n", "é你好😀 áßthe in", "\r\n\t x()[]{}", "aaab", "ththeere "]


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def pieces():
    with open(MODEL, "rb") as f:
        return Pieces(f.read())


@pytest.mark.parametrize("letters", LETTERS)
def test_merges_like_the_library(library, pieces, letters):
    rng = random.Random(letters)
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(3000)] + [letters * 2000]
    marked = pa.array([" " + t.replace("▁", " ") for t in texts])
    assert pieces.encode(marked).to_pylist() == library.encode(texts)


def test_column_functions(spark, library):
    rng = random.Random(1)
    long = "".join(rng.choices("abcdefghij", k=60000))
    texts = [None, "", " ", "  two", "▁", "\0", "the same", "the same", long] + ["".join(rng.choices("ab é\n", k=9)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    encoded = rows.select("doc_id", encoder(MODEL)(F.col("text")).alias("ids"))
    for r in encoded.select("*", decoder(MODEL)(F.col("ids")).alias("text")).collect():
        want = library.encode(texts[r.doc_id] or "")
        assert (r.ids, r.text) == (want, library.decode(want))
    assert encoded.limit(0).select(decoder(MODEL)(F.col("ids"))).count() == 0


def test_missing_numbers_spell_nothing(spark):
    rows = spark.createDataFrame([(None,), ([],), ([264, None, 287],)], "ids array<int>")
    assert [r[0] for r in rows.select(decoder(MODEL)(F.col("ids"))).collect()] == ["", "", "a b"]
