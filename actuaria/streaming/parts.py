"""Figures kept current by adding up parts: each delivery writes its own share only.

The rows of a micro-batch are summarised by themselves and stored as a part, so it
writes as many rows as it touches groups.  Eight parts of one size are merged into one,
so few parts exist at any time, and a row is rewritten only when eight times more
has arrived.  The published view adds the parts up; no state is kept elsewhere.

A note names the parts after each batch.  A batch that runs again after a stop finds
itself noted and adds nothing; one that stopped half-way starts again from the
note before it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from actuaria.functions.cohort import eligible
from actuaria.operators.sampling import SAMPLE_COLUMNS, add_to_draw
from actuaria.operators.summary import MONEY, PERSON_ACTIVITY_GRAIN, annual_spend_per_person, unclassified_audit
from actuaria.sources.catalog import delete_folder
from actuaria.sources.notes import latest_note, write_note
from actuaria.study import PERSON, Study

MERGED = 8


@dataclass(frozen=True)
class Figures:
    """A summary by ``keys`` whose parts can be added up: how rows are summarised, how
    each measure of parts is merged, and how it is shown if that is not the same."""

    summarise: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    merged: Mapping[str, str]
    shown: Mapping[str, str] = field(default_factory=dict)

    def merge(self, parts: DataFrame) -> DataFrame:
        return parts.groupBy(*self.keys).agg(*[F.expr(e).alias(c) for c, e in self.merged.items()])

    def view(self, paths: Sequence[str]) -> str:
        measures = [f"{e} AS {c}" for c, e in (self.shown or self.merged).items()]
        folder = paths[0].rsplit("/", 1)[0]
        parts = f"{folder}/{{{','.join(p.rsplit('/', 1)[1] for p in paths)}}}"
        return f"SELECT {', '.join([*self.keys, *measures])} FROM parquet.`{parts}` GROUP BY {', '.join(self.keys)}"


SUM = f"CAST(sum(total_amount) AS {MONEY})"


def person_spend(study: Study | None = None) -> Figures:
    """Annual eligible spend and services of every person."""
    merged = {"services": "sum(services)", "classified_services": "sum(classified_services)", "total_amount": SUM}
    return Figures(lambda rows: annual_spend_per_person(rows, study), ("report_year", *PERSON), merged)


def unclassified_spend(study: Study | None = None) -> Figures:
    """Eligible spend per person on activities without a rule."""
    return Figures(lambda rows: unclassified_audit(rows, study), PERSON_ACTIVITY_GRAIN, {"total_amount": SUM})


def people_count(study: Study | None = None, precision: int = 16) -> Figures:
    """Estimated number of different eligible people per year.  Each part holds a sketch of its
    people for each year, of 2^precision bytes at most; their standard error is about 0.4%."""

    def sketches(rows: DataFrame) -> DataFrame:
        # A missing part of a person's key is a value, as in exact counts.
        person = F.to_json(F.struct(*PERSON))
        return eligible(rows, study or Study()).groupBy("report_year").agg(F.hll_sketch_agg(person, precision).alias("people"))

    union = "hll_union_agg(people)"
    return Figures(sketches, ("report_year",), {"people": union}, {"people": f"hll_sketch_estimate({union})"})


def _start(stream: DataFrame, checkpoint: str, publish: Callable[[DataFrame, int], None], trigger_seconds: int | None) -> StreamingQuery:
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    w = w.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds else w.trigger(availableNow=True)
    return w.start()


class _Kept:
    """Folders that this process wrote and replaced; they go once slow readers are done."""

    def __init__(self, keep_seconds: int):
        self.keep_seconds, self.written, self.replaced = keep_seconds, set(), []

    def now(self, spark: SparkSession, paths: Sequence[str]) -> None:
        old, self.written = self.written - set(paths), self.written & set(paths)
        self.replaced += [(time.monotonic(), p) for p in sorted(old)]
        while self.replaced and time.monotonic() - self.replaced[0][0] >= self.keep_seconds:
            delete_folder(spark, self.replaced.pop(0)[1])


def show(spark: SparkSession, figures: Figures, sink: str, table: str) -> DataFrame:
    """Points view ``table`` at the parts stored last, in one catalog step."""
    note = latest_note(spark, f"{sink}/notes")
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS {figures.view([p for _, p in note['parts']])}")
    return spark.table(table)


def publish_figures(
    stream: DataFrame, figures: Figures, sink: str, checkpoint: str, table: str, trigger_seconds: int | None = None, keep_seconds: int = 3600,
) -> StreamingQuery:
    """Keep view ``table`` current with the figures of all rows that have arrived.  Without
    ``trigger_seconds``, process what is there and end."""
    kept = _Kept(keep_seconds)

    def write(rows: DataFrame, batch: int) -> str:
        path = f"{sink}/part-{batch:012d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(path)
        kept.written.add(path)
        return path

    def publish(rows: DataFrame, batch: int) -> None:
        spark = rows.sparkSession
        note = latest_note(spark, f"{sink}/notes") or {"batch": -1, "parts": []}
        if note["batch"] < batch:
            parts = [*note["parts"], [1, write(figures.summarise(rows), batch)]]
            while len(parts) >= MERGED and len({size for size, _ in parts[-MERGED:]}) == 1:
                last = parts[-MERGED:]
                merged = figures.merge(spark.read.parquet(*[p for _, p in last]))
                parts[-MERGED:] = [[sum(size for size, _ in last), write(merged, batch)]]
            write_note(spark, f"{sink}/notes/{batch:012d}.json", {"batch": batch, "parts": parts})
            kept.now(spark, [p for _, p in parts])
        show(spark, figures, sink, table)

    return _start(stream, checkpoint, publish, trigger_seconds)


def publish_sample(
    stream: DataFrame, study: Study, sink: str, checkpoint: str, trigger_seconds: int | None = None, keep_seconds: int = 3600,
) -> StreamingQuery:
    """Keep a sample of ``study.n`` people per year, one claim each, current while claims arrive.

    It always equals a fresh draw over all claims so far, but reads only the new ones
    and the sample before.  ``read_sample`` gives its rows.
    """
    kept = _Kept(keep_seconds)

    def publish(rows: DataFrame, batch: int) -> None:
        spark = rows.sparkSession
        note = latest_note(spark, f"{sink}/notes") or {"batch": -1}
        if note["batch"] < batch:
            before = spark.read.parquet(note["path"]) if "path" in note else None
            path = f"{sink}/sample-{batch:012d}-{uuid.uuid4().hex[:8]}"
            add_to_draw(before, rows, study).write.parquet(path)
            write_note(spark, f"{sink}/notes/{batch:012d}.json", {"batch": batch, "path": path})
            kept.written.add(path)
            kept.now(spark, [path])

    return _start(stream, checkpoint, publish, trigger_seconds)


def read_sample(spark: SparkSession, sink: str) -> DataFrame:
    """The people drawn last, each with one whole claim."""
    drawn = spark.read.parquet(latest_note(spark, f"{sink}/notes")["path"])
    return drawn.select(*[F.col(c) if c in drawn.columns else F.col("claim")[c].alias(c) for c in SAMPLE_COLUMNS])
