"""How large must a sample be?  Sample-size ladders and bootstrap intervals.

Both walk people in the study's draw order.  Instead of sorting a year in
one task, people are ranked within priority buckets (the leading hex digits
of their MD5 priority) and a small per-bucket table of counts and sums,
bounded by years x 4096 rows, turns bucket ranks into global ranks and
running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actuaria.operators.sampling import BUCKET_DIGITS, lowest_n, person_priority
from actuaria.operators.summary import annual_spend_per_person
from actuaria.session import materialize
from actuaria.study import PERSON, Study


def ranked_running_totals(people: DataFrame, value: str, seed: str, bucket_digits: int = BUCKET_DIGITS) -> DataFrame:
    """Add ``rank`` (1-based draw order within the year) and ``upto`` (sum of
    ``value`` over the first ``rank`` people) to one row per person-year."""
    p = materialize(people.withColumn("_prio", person_priority(seed, ["report_year"])).withColumn(
        "_bucket", F.substring("_prio", 1, bucket_digits)
    ), "ranked-people")
    b = p.groupBy("report_year", "_bucket").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    run = Window.partitionBy("report_year").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.select(
        "report_year", "_bucket",
        (F.sum("_n").over(run) - F.col("_n")).alias("_n_before"),
        (F.sum("_s").over(run) - F.col("_s")).alias("_s_before"),
    )
    # At most years x 16**bucket_digits rows, whatever the data size.
    j = p.join(F.broadcast(b), ["report_year", "_bucket"])
    w = Window.partitionBy("report_year", "_bucket").orderBy(
        "_prio", F.col("id_type").asc_nulls_first(), F.col("id_number").asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.select(
        *people.columns,
        (F.col("_n_before") + F.count(F.lit(1)).over(w)).alias("rank"),
        (F.col("_s_before") + F.sum(value).over(w)).alias("upto"),
    )


def adequate_sample_size(claims: DataFrame, study: Study, start: int = 100, tolerance: float = 0.02) -> DataFrame:
    """Smallest size on the ladder start, 2*start, 4*start, ... (below the
    year's N people) whose sample mean annual spend is within ``tolerance``
    of the population mean; N when none is."""
    per = annual_spend_per_person(claims, study).select(
        "report_year", *PERSON, F.coalesce(F.col("total_amount"), F.lit(0)).cast("double").alias("spend")
    )
    ranked = ranked_running_totals(per, "spend", study.seed)
    size = F.col("rank")
    is_step = (size % start == 0) & (F.expr(f"bit_count(cast(rank / {start} as bigint))") == 1)
    totals = per.groupBy("report_year").agg(F.count(F.lit(1)).alias("N"), F.sum("spend").alias("_total"))
    steps = ranked.join(totals, "report_year").where((is_step & (size < F.col("N"))) | (size == F.col("N")))
    pop_mean = F.col("_total") / F.col("N")
    steps = steps.select(
        "report_year", F.col("rank").alias("sample_size"), pop_mean.alias("population_mean"),
        (F.col("upto") / F.col("rank")).alias("sample_mean"), "N",
    )
    ok = (F.abs(F.col("sample_mean") - F.col("population_mean")) <= tolerance * F.abs(F.col("population_mean"))) | (
        F.col("sample_size") == F.col("N")
    )
    first = steps.where(ok).groupBy("report_year").agg(F.min("sample_size").alias("sample_size"))
    out = steps.join(first, ["report_year", "sample_size"])
    return out.select(
        "report_year", F.col("sample_size").cast("bigint").alias("sample_size"), "population_mean", "sample_mean",
        F.when(F.col("population_mean") != 0,
               (F.col("sample_mean") - F.col("population_mean")) / F.col("population_mean")).alias("relative_error"),
    )


# Cumulative Poisson(1) probabilities P(X <= k), k = 0..9, used to turn a
# uniform hash into a Poisson(1) resampling weight.
_POISSON1_CDF = (
    0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462,
    0.9963401531726563, 0.9994058151824183, 0.9999167588507119, 0.9999897508033253,
    0.9999988747974020, 0.9999998885745217,
)


def _poisson_weight(u) -> F.Column:
    expr = F.lit(len(_POISSON1_CDF))
    for k in reversed(range(len(_POISSON1_CDF))):
        expr = F.when(u < F.lit(_POISSON1_CDF[k]), F.lit(k)).otherwise(expr)
    return expr


def bootstrap_spend_interval(
    claims: DataFrame, study: Study, replicates: int = 200, level: float = 0.95
) -> DataFrame:
    """Poisson-bootstrap interval of mean annual spend per sampled person.

    The sample is the flagship draw of ``n`` people per year; each person's
    annual eligible spend is their true yearly total.  Every replicate gives
    each person a Poisson(1) weight derived from a hash of (seed, replicate,
    person), so replicates are repeatable and need no shuffle of people:
    each task emits (year, replicate) partial sums, which Spark combines
    before the shuffle.  Percentiles are taken over the replicate means.
    """
    # Annual spend is already one row per person and year: rank those rows
    # directly with the flagship study's person priorities.
    spend = annual_spend_per_person(claims, study).withColumn("_prio", person_priority(study.seed, ["report_year"]))
    drawn = lowest_n(spend, ["report_year"], "_prio", study.n, ties=list(PERSON))
    x = drawn.select("report_year", *PERSON, F.coalesce("total_amount", F.lit(0)).cast("double").alias("x"))
    reps = x.select("report_year", *PERSON, "x", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("rep"))
    h = F.xxhash64(F.lit(study.seed), F.lit("boot"), F.col("rep"), F.col("report_year"), *[F.col(k) for k in PERSON])
    u = (F.abs(h % F.lit(1_000_000_007)).cast("double") + 0.5) / F.lit(1_000_000_007.0)
    w = _poisson_weight(u)
    per_rep = reps.select("report_year", "rep", w.alias("w"), (w * F.col("x")).alias("wx")).groupBy(
        "report_year", "rep"
    ).agg(F.sum("wx").alias("_wx"), F.sum("w").alias("_w"))
    means = per_rep.where(F.col("_w") > 0).select("report_year", (F.col("_wx") / F.col("_w")).alias("m"))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    ci = means.groupBy("report_year").agg(
        F.percentile(F.col("m"), F.lit(lo)).alias("ci_low"),
        F.percentile(F.col("m"), F.lit(hi)).alias("ci_high"),
        F.count(F.lit(1)).alias("replicates"),
    )
    point = x.groupBy("report_year").agg(F.count(F.lit(1)).alias("sample_people"), F.avg("x").alias("sample_mean"))
    return point.join(ci, "report_year").select(
        "report_year", "sample_people", "sample_mean", "ci_low", "ci_high", "replicates"
    )
