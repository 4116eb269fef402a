"""A study's stored steps, and the record of what each was made from.

Starting a run again does only what is left: a step whose record names the same study
and the same input files is read, not computed.  With another study or other files
it is computed again, and its table is replaced as a whole.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from actuaria.sources.catalog import write_path
from actuaria.sources.notes import read_note, table_state, write_note
from actuaria.study import Study

log = logging.getLogger(__name__)


class Run:
    """The steps of one run, below ``folder``.

    ``study`` holds the parameters that a step's result depends on besides the ``inputs``.
    Inputs that are no stored tables can change unseen, so their steps are always computed.
    """

    def __init__(self, spark: SparkSession, folder: str, study: Study | None = None, inputs: Sequence[DataFrame] = (), **parameters):
        states = [table_state(t) for t in inputs]
        self.spark, self.folder = spark, folder
        source = {"study": study and asdict(study), "inputs": states, **parameters}
        self.source = None if None in states else json.loads(json.dumps(source))

    def store(self, step: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = (), compact: bool = False) -> DataFrame:
        """The stored table of a step, computed only if it isn't finished yet."""
        path, record = f"{self.folder}/{step}", f"{self.folder}/record/{step}.json"
        done = read_note(self.spark, record) or {}
        if self.source and done.get("source") == self.source:
            log.info("%s is finished already", path)
        else:
            write_note(self.spark, record, {})  # from now on the stored table counts as unfinished
            rows = build()
            write_path(rows, path, partition_by, compact=compact)
            done = {"source": self.source, "schema": rows.schema.jsonValue()}
            write_note(self.spark, record, done)
        schema = StructType.fromJson(done["schema"])
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)
