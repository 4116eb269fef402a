"""Storing results as tables: replace, empty, drop, and checked file loads.

Stored tables are the studies' deliverables and the points where a long job
cuts its lineage: once written, a later stage reads the files instead of
recomputing from the fact table, which also makes a rerun after a lost
executor or a stopped job cheap.  Writes use overwrite mode, so rerunning a
job rewrites identical tables instead of appending a second copy.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from hashlib import md5

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actuaria.sources.tables import CLAIMS_SCHEMA, SchemaMismatch, require_columns


#: Stored bytes for which a bucket is made.
BUCKET_BYTES = 256 << 20

#: Shares of a partition's rows that are gathered apart before it is written.
SHARES = 8


def bucket_count(df: DataFrame) -> int:
    """A power of two that keeps buckets near ``BUCKET_BYTES``, 8 at least."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return 1 << max(3, (size // BUCKET_BYTES).bit_length())


def replace_table(
    df: DataFrame, name: str, partition_by: Sequence[str] = (), bucket_by: Sequence[str] = (), buckets: int | None = None, path: str | None = None
) -> None:
    """Store ``df`` as catalog table ``name``, replacing its rows and schema.

    Rows equal in ``bucket_by`` share a bucket, so that later steps group and join by
    these columns without a shuffle; by default the size of ``df`` says how many buckets.
    """
    if bucket_by:
        buckets = buckets or bucket_count(df)
        # One task for each bucket; the tasks of far larger ones are split.
        df = df.hint("rebalance", buckets, *[F.col(c) for c in bucket_by])
    w = df.write.mode("overwrite").option("overwriteSchema", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if bucket_by:
        w = w.bucketBy(buckets, *bucket_by)
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)


def truncate_table(spark: SparkSession, name: str) -> None:
    """Remove every row of ``name`` and keep its columns."""
    spark.sql(f"TRUNCATE TABLE {name}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove table ``name``; fails when it does not exist."""
    spark.sql(f"DROP TABLE {name}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def write_path(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet", compact: bool = False, keep_others: bool = False
) -> None:
    """Write ``df`` to ``path`` replacing what is there.

    With ``keep_others``, partitions that ``df`` has no rows for stay (dynamic
    partition overwrite), as a load of further deliveries needs.
    Partitioned rows are first gathered by partition value, as a writing task sorts all of
    its rows; Spark splits values above its advisory partition size over several tasks.
    It can only part rows of different tasks, so each task deals its rows of a value into
    ``SHARES``.  ``compact=True`` leaves that out, so that small values are one file.
    """
    if partition_by:
        keys = [*partition_by]
        if not compact:
            # From the row itself, so that a repeated task deals its rows alike.
            df, keys = df.withColumn("_share", F.pmod(F.xxhash64(*df.columns), F.lit(SHARES))), [*keys, "_share"]
        df = df.hint("rebalance", *[F.col(c) for c in keys]).drop("_share")
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic" if keep_others else "static")
    w.save(path)


def check_file(spark: SparkSession, path: str, declared: T.StructType = CLAIMS_SCHEMA) -> str | None:
    """The reason a delivered file does not match ``declared``, or None.

    A delivery may be a folder of several files; each must match.  Reads only
    the files' footers (their schemas), not their rows.
    """
    try:
        for part in spark.read.parquet(path).inputFiles():
            require_columns(spark.read.parquet(part), declared, part)
    except SchemaMismatch as e:
        return str(e)
    except AnalysisException as e:
        return f"{path}: unreadable ({e.getErrorClass()})"
    return None


def ingest_files(
    spark: SparkSession,
    files: Sequence[str],
    target: str,
    declared: T.StructType = CLAIMS_SCHEMA,
    partition_by: Sequence[str] = ("report_year",),
) -> tuple[DataFrame, dict[str, str]]:
    """Load delivered files into ``target`` under the declared schema.

    Every file is checked before anything is written; a mismatching file is
    refused whole and reported.  The accepted files are read with their
    declared columns (values unchanged, repeats kept) and written partitioned
    by report year and by delivered file, with dynamic partition overwrite:
    rerunning a load after a stop rewrites exactly that file's rows, and
    loading a later delivery leaves earlier ones untouched.  Returns the
    whole loaded table (declared columns) and the refusals.
    """
    refused = {f: r for f in files if (r := check_file(spark, f, declared))}
    accepted = [f for f in files if f not in refused]
    names = [f.name for f in declared.fields]
    if accepted:
        deliveries = [spark.read.parquet(f).select(*names, F.lit(md5(f.encode()).hexdigest()[:16]).alias("delivery")) for f in accepted]
        write_path(reduce(DataFrame.union, deliveries), target, [*partition_by, "delivery"], keep_others=True)
    if accepted or _exists(spark, target):
        loaded = spark.read.parquet(target).select(*[F.col(n).cast(f.dataType) for n, f in zip(names, declared.fields)])
    else:
        loaded = spark.createDataFrame([], declared)
    return loaded, refused


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system of a path, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder.  For those that the calling process wrote itself, once outdated."""
    fs, p = file_system(spark, path)
    fs.delete(p, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
