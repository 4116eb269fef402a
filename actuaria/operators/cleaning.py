"""Cleaning claims once for all studies: single copies, uniform codes and names,
and rows that no study can use set aside with the reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actuaria.operators.quality import prevailing
from actuaria.session import materialize

CODES = ("id_type", "id_number", "insurer_code", "regime", "activity_code", "activity_type", "rule_code")
# Names, and the code that each belongs to.
NAMES = {"insurer_name": "insurer_code", "activity_name": "activity_code", "rule_name": "rule_code"}
NEEDED = ("id_type", "id_number", "amount")
# Space, tab, line breaks and no-break space.
BLANKS = " \t\r\n\u00a0"


def strip(text: Column) -> Column:
    """Text without blanks at its ends; null if nothing is left."""
    return F.nullif(F.btrim(text, F.lit(BLANKS)), F.lit(""))


def single_copies(claims: DataFrame) -> DataFrame:
    """One row per claim.  Of copies that differ the smallest is kept, so a
    recomputed task keeps the same one.

    Copies are few, so rows are gathered by claim at once: picking among a reading
    task's own rows first would sort all of them and leave nearly as many."""
    rest = [c for c in claims.columns if c != "claim_id"]
    return claims.repartition("claim_id").groupBy("claim_id").agg(F.min(F.struct(*rest)).alias("_row")).select(
        *[F.col("_row")[c].alias(c) if c != "claim_id" else F.col(c) for c in claims.columns]
    )


def check_claims(claims: DataFrame) -> DataFrame:
    """Single copies with stripped codes and names, and ``reason``: the needed
    columns that a row lacks, or null if it is usable."""
    rows = single_copies(claims).withColumns(
        {c: F.upper(strip(F.col(c))) for c in CODES} | {c: strip(F.col(c)) for c in NAMES}
    )
    lacking = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in NEEDED])
    return rows.withColumn("reason", F.nullif(lacking, F.lit("")))


def unify_names(rows: DataFrame) -> DataFrame:
    """Every code's most frequent name on all its rows.  Names of rows without a
    code stay as they are.

    The names are counted in one pass and stored, so that Spark sees how small
    each list of names is when it joins it."""
    pairs = F.inline(F.array(*[
        F.struct(F.lit(name).alias("kind"), F.col(code).alias("code"), F.col(name).alias("name")) for name, code in NAMES.items()
    ]))
    counted = rows.select(pairs).groupBy("kind", "code", "name").agg(F.count(F.lit(1)).alias("n"))
    counted = materialize(counted, "name-counts")
    out = rows
    for name, code in NAMES.items():
        usual = materialize(prevailing(counted.where(F.col("kind") == name), "code", "name"), f"usual-{name}")
        usual = usual.select(F.col("code").alias("_code"), F.col("name").alias("_name"))
        out = out.join(usual, F.col(code) == F.col("_code"), "left").withColumn(
            name, F.when(F.col(code).isNull(), F.col(name)).otherwise(F.col("_name"))
        ).drop("_code", "_name")
    return out.select(*rows.columns)
