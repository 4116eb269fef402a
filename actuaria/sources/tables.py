"""Table schemas, reading and up-front schema checks.

Every job checks the columns and types it needs before it reads a row, so a
wrongly delivered table fails at analysis time instead of half-way through a
multi-hour job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_D = T.DateType()
_M = T.DecimalType(18, 2)
_TS = T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Billed services, already labelled with their service-group rule.
CLAIMS_SCHEMA = _schema(
    ("claim_id", _S),
    ("report_year", _I),
    ("service_date", _D),
    ("id_type", _S),
    ("id_number", _S),
    ("insurer_code", _S),
    ("insurer_name", _S),
    ("regime", _S),
    ("record_type", _I),
    ("activity_code", _S),
    ("activity_name", _S),
    ("activity_desc", _S),
    ("activity_type", _S),
    ("rule_code", _S),
    ("rule_name", _S),
    ("amount", _M),
    ("loaded_at", _TS),
)

# Billed services before classification.
CLAIMS_RAW_SCHEMA = _schema(
    ("claim_id", _S),
    ("report_year", _I),
    ("service_date", _D),
    ("id_type", _S),
    ("id_number", _S),
    ("insurer_code", _S),
    ("regime", _S),
    ("record_type", _I),
    ("activity_code", _S),
    ("amount", _M),
    ("loaded_at", _TS),
)

# One row per classified procedure, one code column per catalogue version.
CROSSWALK_SCHEMA = _schema(
    ("canonical_code", _S),
    ("code_201802", _S),
    ("code_202001", _S),
    ("code_202101", _S),
    ("code_202202", _S),
    ("rule_code", _S),
    ("rule_name", _S),
)

SCHEMAS = {
    "claims": CLAIMS_SCHEMA,
    "claims_raw": CLAIMS_RAW_SCHEMA,
    "crosswalk": CROSSWALK_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A table lacks a required column or holds it with another type."""


def require_columns(df: DataFrame, required: T.StructType | Iterable, what: str = "table") -> DataFrame:
    """Fail unless ``df`` has every required column with the required type.

    ``required`` is a StructType, or names (type not checked).  Extra columns
    pass through untouched.  Only the schema is inspected; no row is read.
    """
    have = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    if isinstance(required, T.StructType):
        for f in required.fields:
            t = have.get(f.name.lower())
            if t is None:
                problems.append(f"missing column {f.name}")
            elif t != f.dataType:
                problems.append(
                    f"column {f.name} is {t.simpleString()}, expected {f.dataType.simpleString()}"
                )
    else:
        for name in required:
            if name.lower() not in have:
                problems.append(f"missing column {name}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df


def read_table(spark: SparkSession, base: str, name: str, check: bool = True) -> DataFrame:
    """Read ``<base>/<name>.parquet`` and check its schema when it is a known table."""
    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    if check and name in SCHEMAS:
        require_columns(df, SCHEMAS[name], name)
    return df


def describe(df: DataFrame) -> DataFrame:
    """Column names and Spark SQL type names of a table, like DESCRIBE TABLE.

    Built from the schema alone: one row per column, ``comment`` null.
    """
    spark = df.sparkSession
    rows = [(f.name, f.dataType.simpleString(), None) for f in df.schema.fields]
    return spark.createDataFrame(rows, "col_name string, data_type string, comment string")
