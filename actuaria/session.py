"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a study job wants on any cluster: adaptive execution (runtime
# coalescing of shuffle partitions and skew-join splitting) and UTC dates.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Shuffle partitions sized at run time to about 256 MB each, and scan
    # splits of the same size: large enough to keep task counts manageable
    # on a 100 TB table, small enough to aggregate and sort in executor memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
    "spark.sql.files.maxPartitionBytes": str(256 << 20),
    # Streams keep every group (no row is dropped as late): RocksDB holds
    # large state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "actuaria", conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep stream checkpoints and intermediate tables there, never in a
    machine-local folder.  It must be set (tests set their own).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for this cluster")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# Folders handed out by scratch_path in this process, oldest first.
_CREATED: list[str] = []


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/actuaria/{purpose}-{uuid.uuid4().hex[:12]}"
    _CREATED.append(path)
    return path


#: The session setting that names a run.
RUN = "spark.actuaria.run"


def run_name(spark: SparkSession) -> str | None:
    return spark.conf.get(RUN, None) or None


def output_path(spark: SparkSession, purpose: str) -> str:
    """Where a job keeps its results and progress.

    In a session whose setting ``spark.actuaria.run`` names a run, it is that
    run's own folder, so a rerun after a stop goes on from what is stored there
    or writes the same tables again.  Without a name it is a fresh folder.
    """
    run = run_name(spark)
    return f"{checkpoint_root(spark)}/actuaria/runs/{run}/{purpose}" if run else scratch_path(spark, purpose)


def remove_scratch(spark: SparkSession) -> int:
    """Delete the folders this process created with ``scratch_path``.

    Only those folders are touched.  Call it when no DataFrame built by this
    process still reads them (results are lazy).  Returns how many existed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _CREATED:
        p = jvm.org.apache.hadoop.fs.Path(_CREATED.pop())
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            fs.delete(p, True)
            removed += 1
    return removed


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    read it back: later stages read the stored rows instead of recomputing
    them, and a lost executor costs a re-read, not a recomputation from the
    fact table.  (``DataFrame.checkpoint`` would compute its input twice.)"""
    path = scratch_path(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
