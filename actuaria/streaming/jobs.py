"""Keep summaries, audits and loads current while claims arrive.

Every stream keeps its progress (source offsets and aggregation state) in a
checkpoint folder, so a restart after a stop resumes where it left off
without losing or double-counting rows.  No watermark is used: late rows are
never dropped, so aggregation state holds every group (use the RocksDB
state store on a cluster; ``RECOMMENDED_STREAM_CONF``).

Aggregating streams publish their complete result after each micro-batch,
either as a catalog table switched to a new folder per batch (readers never
see a partial result) or as an overwritten folder; row streams (de-duplication,
classification) append through Spark's file sink, which commits each
micro-batch exactly once.  Figures per person, which are many, are kept current
part by part instead (``streaming.parts``).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from actuaria.functions.cohort import eligible
from actuaria.functions.columns import default_label, utc_date, year_range
from actuaria.operators.classify import CLASSIFIED_COLUMNS, crosswalk_listings
from actuaria.operators.summary import (
    MONEY,
    cohort_summary,
    population_summary,
    total_amount,
)
from actuaria.sources.catalog import delete_folder, write_path
from actuaria.sources.tables import CLAIMS_RAW_SCHEMA, CLAIMS_SCHEMA
from actuaria.study import DEFAULT_LABEL, STUDY_YEARS, Study

RECOMMENDED_STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def read_stream(
    spark: SparkSession,
    folder: str,
    schema=CLAIMS_SCHEMA,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` (those matching ``file_glob``, if
    given) as a stream with a fixed schema."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    return r.parquet(folder)


def publish_complete(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, trigger_seconds: int = 60
) -> StreamingQuery:
    """Run an aggregating stream and overwrite ``sink`` with its full result
    after every micro-batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_path(batch, sink)

    w = stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w.start()


def publish_table(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    table: str,
    available_now: bool = True,
    trigger_seconds: int = 60,
    keep_seconds: int = 3600,
) -> StreamingQuery:
    """Run an aggregating stream and publish its full result as catalog
    view ``table`` after every micro-batch.

    Each attempt at a batch writes a folder of its own, then the view is
    pointed at it in one catalog step, so readers in any session see the previous
    or the new result, never a partial one.  Folders written by this call are
    removed ``keep_seconds`` after their replacement, when slow readers are done.
    """
    written: list[str] = []
    replaced: list[tuple[float, str]] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{sink}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(path)
        spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM parquet.`{path}`")
        now = time.monotonic()
        replaced.extend((now, old) for old in written)
        written[:] = [path]
        while replaced and now - replaced[0][0] > keep_seconds:
            delete_folder(spark, replaced.pop(0)[1])

    w = stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w.start()


def append_files(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, trigger_seconds: int = 60
) -> StreamingQuery:
    """Append a row stream to parquet files with exactly-once commits."""
    w = stream.writeStream.outputMode("append").format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w.start()


# Transformations of a claims stream.  Each is the batch definition applied
# to the stream, so batch and stream results agree by construction.

def population_summary_stream(claims: DataFrame) -> DataFrame:
    return population_summary(claims)


def cohort_summary_stream(claims: DataFrame, study: Study | None = None) -> DataFrame:
    return cohort_summary(claims, study)


def load_monitor_stream(claims: DataFrame, late_years: int = 2) -> DataFrame:
    """Arrivals per UTC load day and report year, with late rows counted."""
    day = utc_date("loaded_at")
    late = F.year(day) - F.col("report_year") >= late_years
    return claims.groupBy(day.alias("load_date"), "report_year").agg(
        F.count(F.lit(1)).alias("row_count"), total_amount(), F.count(F.when(late, 1)).alias("late_rows")
    )


def dedup_stream(claims: DataFrame) -> DataFrame:
    """Pass a row unless its claim_id already passed (state keeps every id)."""
    return claims.dropDuplicates(["claim_id"])


def classify_stream(raw: DataFrame, crosswalk: DataFrame, years=STUDY_YEARS, default: str = DEFAULT_LABEL) -> DataFrame:
    """Stream-static join of arriving raw services with the crosswalk listings
    (a broadcast catalogue), as in the batch classification."""
    rows = raw.where(year_range("service_date", years))
    listings = crosswalk_listings(crosswalk)
    j = rows.join(listings, rows["activity_code"] == listings["code"], "left")
    return j.select(
        *[rows[c] for c in CLASSIFIED_COLUMNS[:9]],
        listings["canonical_code"],
        default_label(listings["rule_code"], default).alias("rule_code"),
        default_label(listings["rule_name"], default).alias("rule_name"),
    )


def run_to_end(query: StreamingQuery, timeout_seconds: int | None = None) -> None:
    """Wait for an available-now stream to finish; raise its error if any."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()


def run_aggregate(
    spark: SparkSession,
    source: str,
    transform: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    schema=CLAIMS_SCHEMA,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Process every file now in ``source`` and return the published result:
    catalog table ``table`` when given (versioned, switched atomically),
    otherwise the folder ``sink`` overwritten after each batch."""
    stream = read_stream(spark, source, schema, max_files_per_trigger, file_glob)
    if table:
        run_to_end(publish_table(transform(stream), sink, checkpoint, table))
        return spark.table(table)
    run_to_end(publish_complete(transform(stream), sink, checkpoint))
    return spark.read.parquet(sink)


def run_append(
    spark: SparkSession,
    source: str,
    transform: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    schema=CLAIMS_SCHEMA,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Append every row stream result for the files now in ``source``."""
    stream = read_stream(spark, source, schema, max_files_per_trigger, file_glob)
    q = append_files(transform(stream), sink, checkpoint)
    run_to_end(q)
    return spark.read.parquet(sink)


__all__ = [
    "CLAIMS_RAW_SCHEMA",
    "MONEY",
    "classify_stream",
    "cohort_summary_stream",
    "dedup_stream",
    "load_monitor_stream",
    "population_summary_stream",
    "run_aggregate",
    "run_append",
]
