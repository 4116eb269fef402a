"""Small notes that jobs keep beside their tables: what is stored there, and from what."""

from __future__ import annotations

import json
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.sources.catalog import file_system


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    fs, p = file_system(spark, path)
    out = fs.create(p, True)
    try:
        data = bytearray(json.dumps(note).encode())
        out.write(data, 0, len(data))
    finally:
        out.close()


def read_note(spark: SparkSession, path: str) -> dict | None:
    """The note, or None if it is missing or was not written to its end."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def latest_note(spark: SparkSession, folder: str) -> dict | None:
    """The last complete note of a folder, by name."""
    fs, p = file_system(spark, folder)
    names = sorted((s.getPath().getName() for s in fs.listStatus(p)), reverse=True) if fs.exists(p) else []
    return next((note for name in names if (note := read_note(spark, f"{folder}/{name}"))), None)


def table_state(table: DataFrame) -> str | None:
    """A text that changes whenever the files behind a table, or the steps that lead from
    them to it, change.  None if it has no files, so that nothing can be said."""
    files = [unquote(f) for f in table.inputFiles()]
    if not files:
        return None
    # Sizes and times come from the listing; no file is opened.
    listed = table.sparkSession.read.format("binaryFile").load(files).select(F.xxhash64("path", "length", "modificationTime").alias("h"))
    count, total = listed.agg(F.count("*"), F.sum(F.col("h").cast("decimal(38,0)"))).first()
    steps = re.sub(r"#\d+L?", "", table._jdf.queryExecution().analyzed().toString())
    return f"{count} files, {total}: {steps}"
