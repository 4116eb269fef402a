"""Exact order statistics per group without sorting a group in one task.

The value at rank ``k`` of a group (1-based, ascending) is found in three
steps: values are binned on a fine, monotone log scale; a small histogram
per (group, bin) with running totals locates the bin holding rank ``k``;
only that bin's distinct values are counted and ranked.  A group holding a
third of all rows is therefore never sorted whole, and the histogram is
bounded by groups x bins, independent of the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actuaria.operators.joins import null_safe_join

# Bins per decade of |value|; adjacent bins differ by about 1.2%.
BINS_PER_DECADE = 200


def _bin(value: Column) -> Column:
    """A monotone bin of any real value (negative, zero or positive)."""
    v = value.cast("double")
    return F.floor(F.signum(v) * F.log10(F.abs(v) + 1) * BINS_PER_DECADE).cast("long")


def values_at_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, quantiles: Sequence[float], min_count: int = 1
) -> DataFrame:
    """Per group with at least ``min_count`` non-null values, the smallest
    value whose share of values at or below it reaches q, for each q.

    That is the value at rank ceil(q * c) of the group's c values.  Returns
    one row per group and q: ``groups..., q, value_at, c``.
    """
    groups = list(groups)
    rows = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias("_v"), _bin(F.col(value)).alias("_bin"))
    hist = rows.groupBy(*groups, "_bin").agg(F.count(F.lit(1)).alias("_cnt"))
    per_group = Window.partitionBy(*groups)
    running = per_group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_c", F.sum("_cnt").over(per_group)).withColumn("_upto", F.sum("_cnt").over(running))
    hist = hist.where(F.col("_c") >= min_count)
    qs = F.explode(F.array(*[F.lit(float(q)) for q in quantiles])).alias("q")
    targets = hist.select("*", qs).withColumn(
        "_k", F.greatest(F.lit(1), F.ceil(F.col("q") * F.col("_c") - F.lit(1e-9))).cast("long")
    )
    edge = targets.where((F.col("_upto") - F.col("_cnt") < F.col("_k")) & (F.col("_upto") >= F.col("_k"))).select(
        *groups, "_bin", "q", "_c", (F.col("_k") - (F.col("_upto") - F.col("_cnt"))).alias("_need")
    )
    vals = null_safe_join(rows, edge, [*groups, "_bin"]).groupBy(*groups, "q", "_c", "_need", "_v").agg(
        F.count(F.lit(1)).alias("_m")
    )
    w = Window.partitionBy(*groups, "q").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    vals = vals.withColumn("_cum", F.sum("_m").over(w))
    return vals.where((F.col("_cum") >= F.col("_need")) & (F.col("_cum") - F.col("_m") < F.col("_need"))).select(
        *groups, "q", F.col("_v").alias("value_at"), F.col("_c").alias("c")
    )
