"""Streams end equal to the batch result, across batches and a restart."""

import os
import tempfile

import pytest

from actuaria.operators.classify import classify_any_version
from actuaria.operators.summary import (
    cohort_summary,
    population_summary,
)
from actuaria.sources.tables import CLAIMS_RAW_SCHEMA
from actuaria.sources.tables import read_table
from actuaria.streaming import jobs as stream
from tests.conftest import bag


def _split(spark, sf001, parts):
    """Write the claims table as several files in a fresh folder."""
    root = tempfile.mkdtemp(prefix="stream-src-")
    claims = read_table(spark, sf001, "claims")
    chunks = claims.randomSplit([1.0] * parts, seed=3)
    return root, chunks


def test_summary_survives_restart(spark, sf001):
    src, chunks = _split(spark, sf001, 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    for i, c in enumerate(chunks[:2]):
        c.write.parquet(os.path.join(src, f"part{i}"))
    # Files arrive in sub-folders; the glob filter picks parquet files only.
    def run():
        q = stream.publish_complete(
            stream.population_summary_stream(stream.read_stream(spark, src + "/*", max_files_per_trigger=1)),
            f"{out}/table", f"{out}/ck",
        )
        stream.run_to_end(q)
    run()
    for i, c in enumerate(chunks[2:], start=2):
        c.write.parquet(os.path.join(src, f"part{i}"))
    run()
    got = bag(tuple(r) for r in spark.read.parquet(f"{out}/table").collect())
    want = bag(tuple(r) for r in population_summary(read_table(spark, sf001, "claims")).collect())
    assert got == want


def test_dedup_passes_each_claim_once_across_restart(spark, sf001):
    src, chunks = _split(spark, sf001, 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    chunks[0].write.parquet(os.path.join(src, "p0"))
    def run():
        q = stream.append_files(stream.dedup_stream(stream.read_stream(spark, src + "/*")), f"{out}/t", f"{out}/ck")
        stream.run_to_end(q)
    run()
    # The second delivery repeats the first one's rows.
    chunks[0].union(chunks[1]).write.parquet(os.path.join(src, "p1"))
    chunks[2].write.parquet(os.path.join(src, "p2"))
    run()
    t = spark.read.parquet(f"{out}/t")
    assert t.count() == t.select("claim_id").distinct().count()
    assert t.count() == read_table(spark, sf001, "claims").select("claim_id").distinct().count()


@pytest.mark.parametrize("name", ["cohort", "load"])
def test_aggregate_streams_equal_batch(spark, sf001, name):
    transforms = {
        "cohort": (stream.cohort_summary_stream, cohort_summary),
        "load": (stream.load_monitor_stream, stream.load_monitor_stream),
    }
    streamed, batch = transforms[name]
    src, chunks = _split(spark, sf001, 3)
    for i, c in enumerate(chunks):
        c.write.parquet(os.path.join(src, f"part{i}"))
    out = tempfile.mkdtemp(prefix="stream-out-")
    q = stream.publish_complete(streamed(stream.read_stream(spark, src + "/*", max_files_per_trigger=2)),
                                f"{out}/t", f"{out}/ck")
    stream.run_to_end(q)
    got = bag(tuple(r) for r in spark.read.parquet(f"{out}/t").collect())
    want = bag(tuple(r) for r in batch(read_table(spark, sf001, "claims")).collect())
    assert got == want


def test_classify_stream_appends_once_across_restart(spark, sf001):
    raw = read_table(spark, sf001, "claims_raw")
    cw = read_table(spark, sf001, "crosswalk")
    src = tempfile.mkdtemp(prefix="stream-raw-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    a, b = raw.randomSplit([1.0, 1.0], seed=5)
    a.write.parquet(os.path.join(src, "p0"))

    def run():
        s = stream.read_stream(spark, src + "/*", schema=CLAIMS_RAW_SCHEMA)
        stream.run_to_end(stream.append_files(stream.classify_stream(s, cw), f"{out}/t", f"{out}/ck"))
    run()
    run()  # a restart with nothing new adds nothing
    b.write.parquet(os.path.join(src, "p1"))
    run()
    got = bag(tuple(r) for r in spark.read.parquet(f"{out}/t").collect())
    want = bag(tuple(r) for r in classify_any_version(raw, cw).collect())
    assert got == want


def test_published_table_switches_versions(spark, sf001):
    src, chunks = _split(spark, sf001, 4)
    out = tempfile.mkdtemp(prefix="stream-pub-")
    for i, c in enumerate(chunks):
        c.write.parquet(os.path.join(src, f"part{i}"))
    q = stream.publish_table(
        stream.population_summary_stream(stream.read_stream(spark, src + "/*", max_files_per_trigger=1)),
        f"{out}/table", f"{out}/ck", "published_population_summary", keep_seconds=0,
    )
    stream.run_to_end(q)
    got = bag(tuple(r) for r in spark.table("published_population_summary").collect())
    want = bag(tuple(r) for r in population_summary(read_table(spark, sf001, "claims")).collect())
    assert got == want
    # Four batches ran; the current folder and the one just replaced remain.
    assert len([d for d in os.listdir(f"{out}/table") if d.startswith("batch-")]) == 2
