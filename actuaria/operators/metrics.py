"""Actuarial figures over the eligible cohort: per-member cost, use rates,
shares, growth, rankings and retention.

Distinct people are counted on de-duplicated (year, type, number) rows,
so people with a null document part count too.  Top-k rankings rank the
already aggregated rows (one per code or person), never raw claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actuaria.functions.cohort import eligible
from actuaria.functions.columns import year_range
from actuaria.operators.ranks import values_at_quantiles
from actuaria.operators.summary import MONEY, annual_spend_per_person, total_amount
from actuaria.session import materialize
from actuaria.study import PERSON, Study


def per_capita_cost_by_rule(claims: DataFrame, study: Study | None = None) -> DataFrame:
    """Annual spend per eligible member for each rule and year.

    The eligible rows are aggregated and stored once, as one row per year, rule and
    person (partial aggregation keeps a hot person cheap); users, members and
    spend all come from that much smaller table.
    """
    rows = eligible(claims, study or Study())
    per_person = materialize(rows.groupBy("report_year", "rule_code", *PERSON).agg(
        F.sum(F.col("amount").cast(MONEY)).alias("_s")
    ), "spend-by-rule")
    per_rule = per_person.groupBy("report_year", "rule_code").agg(
        F.sum("_s").cast(MONEY).alias("total_amount"), F.count(F.lit(1)).alias("users")
    )
    members = per_person.select("report_year", *PERSON).distinct().groupBy("report_year").agg(
        F.count(F.lit(1)).alias("members")
    )
    return per_rule.join(members, "report_year").select(
        "report_year", "rule_code", "total_amount", "users", "members",
        (F.col("total_amount").cast("double") / F.col("members").cast("double")).alias("per_capita"),
    )


def rule_frequency_and_severity(claims: DataFrame, study: Study | None = None) -> DataFrame:
    """Uses per thousand members and average cost per use, per rule and year.

    One stored aggregation to (year, rule, person) serves both the per-rule figures
    and the year's member count.
    """
    rows = eligible(claims, study or Study())
    per_person = materialize(rows.groupBy("report_year", "rule_code", *PERSON).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("amount").cast(MONEY)).alias("_s"),
        F.count("amount").alias("_priced"),
    ), "use-by-rule")
    members = per_person.select("report_year", *PERSON).distinct().groupBy("report_year").agg(
        F.count(F.lit(1)).alias("members")
    )
    per = per_person.where(F.col("rule_code").isNotNull()).groupBy("report_year", "rule_code").agg(
        F.sum("_n").cast("bigint").alias("frequency"),
        F.sum("_s").cast(MONEY).alias("total_amount"),
        F.sum("_priced").alias("_priced"),
    )
    j = per.join(members, "report_year")
    return j.select(
        "report_year", "rule_code", "frequency", "total_amount",
        F.when(F.col("_priced") > 0, F.col("total_amount").cast("double") / F.col("_priced")).alias("severity"),
        (F.lit(1000.0) * F.col("frequency") / F.col("members")).alias("rate_per_thousand"),
    )


def yearly_spend_growth(claims: DataFrame, study: Study | None = None, first: int = 2019, last: int = 2022) -> DataFrame:
    """Year-over-year change in eligible spend per rule (null rule included)."""
    study = (study or Study()).with_(years=tuple(range(first - 1, last + 1)))
    t = eligible(claims, study).groupBy("rule_code", "report_year").agg(total_amount())
    prev = t.select(
        F.col("rule_code").alias("_r"), (F.col("report_year") + 1).alias("_y"),
        F.col("total_amount").alias("previous_amount"),
    )
    cur = t.where(F.col("report_year").between(first, last))
    j = cur.join(prev, cur["rule_code"].eqNullSafe(prev["_r"]) & (cur["report_year"] == prev["_y"]), "full")
    out = j.select(
        F.coalesce(cur["rule_code"], prev["_r"]).alias("rule_code"),
        F.coalesce(cur["report_year"], prev["_y"]).alias("report_year"),
        "total_amount", "previous_amount",
    ).where(F.col("report_year").between(first, last) & F.coalesce("total_amount", "previous_amount").isNotNull())
    growth = F.when(
        F.col("total_amount").isNotNull() & F.col("previous_amount").isNotNull() & (F.col("previous_amount") != 0),
        F.col("total_amount").cast("double") / F.col("previous_amount").cast("double") - 1,
    )
    return out.select("rule_code", "report_year", "total_amount", "previous_amount", growth.alias("growth"))


def insurer_year_share(claims: DataFrame, study: Study | None = None) -> DataFrame:
    """Each insurer's share of the year's eligible spend, and its people
    (one aggregation to person level, then per insurer)."""
    rows = eligible(claims, study or Study())
    per_person = rows.groupBy("report_year", "insurer_code", *PERSON).agg(
        F.sum(F.col("amount").cast(MONEY)).alias("_s")
    )
    j = per_person.groupBy("report_year", "insurer_code").agg(
        F.sum("_s").cast(MONEY).alias("total_amount"), F.count(F.lit(1)).alias("people")
    )
    year_total = F.sum("total_amount").over(Window.partitionBy("report_year"))
    return j.select(
        "report_year", "insurer_code", "total_amount", "people",
        F.try_divide(F.col("total_amount").cast("double"), year_total.cast("double")).alias("spend_share"),
    )


def top_activities_by_spend(claims: DataFrame, study: Study | None = None, k: int = 10) -> DataFrame:
    """The k activity codes with the highest eligible spend per year."""
    rows = eligible(claims, study or Study()).where(F.col("activity_code").isNotNull())
    per = rows.groupBy("report_year", "activity_code").agg(
        total_amount(), F.count(F.lit(1)).alias("services")
    ).where(F.col("total_amount").isNotNull())
    w = Window.partitionBy("report_year").orderBy(F.col("total_amount").desc(), F.col("activity_code"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "report_year", "rank", "activity_code", "total_amount", "services"
    )


def top_cost_persons(claims: DataFrame, study: Study | None = None, k: int = 100) -> DataFrame:
    """The k people with the highest eligible annual spend per year.

    The window keeps only k rows per task and year before its shuffle
    (Spark's group limit), so a year is never sorted in one task.
    """
    per = annual_spend_per_person(claims, study).where(F.col("total_amount").isNotNull())
    w = Window.partitionBy("report_year").orderBy(
        F.col("total_amount").desc(), F.col("id_type").asc_nulls_first(), F.col("id_number").asc_nulls_first()
    )
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "report_year", "rank", *PERSON, "services", "total_amount"
    )


def eligible_population_by_year(claims: DataFrame, study: Study | None = None) -> DataFrame:
    """The sampling frame: people, services and spend per year and insurer."""
    rows = eligible(claims, study or Study())
    per_person = rows.groupBy("report_year", "insurer_code", *PERSON).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("amount").cast(MONEY)).alias("_s")
    )
    return per_person.groupBy("report_year", "insurer_code").agg(
        F.count(F.lit(1)).alias("people"),
        F.sum("_n").cast("bigint").alias("services"),
        F.sum("_s").cast(MONEY).alias("total_amount"),
    )


def person_year_retention(claims: DataFrame, study: Study | None = None, first: int = 2019, last: int = 2022) -> DataFrame:
    """Eligible people of a year who were also eligible the year before.

    Each person's eligible years are compared through a self-join on
    (person, year - 1): an equi-join, shuffled by person.
    """
    study = (study or Study()).with_(years=tuple(range(first - 1, last + 1)))
    p = eligible(claims, study).select("report_year", *PERSON).distinct()
    before = p.select((F.col("report_year") + 1).alias("_y"), *[F.col(k).alias(f"_{k}") for k in PERSON])
    cond = p["report_year"] == before["_y"]
    for k in PERSON:
        cond = cond & p[k].eqNullSafe(before[f"_{k}"])
    flagged = p.join(before, cond, "left").select(
        "report_year", F.col("_y").isNotNull().alias("_kept")
    )
    out = flagged.where(F.col("report_year").between(first, last)).groupBy("report_year").agg(
        F.count(F.lit(1)).alias("people"), F.count(F.when(F.col("_kept"), 1)).alias("retained")
    )
    years = claims.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("report_year"))
    return years.join(out, "report_year", "left").fillna(0, ["people", "retained"]).select(
        "report_year", "people", "retained",
        F.when(F.col("people") > 0, F.col("retained") / F.col("people")).alias("retention"),
    )


def monthly_service_trend(claims: DataFrame, study: Study | None = None, years=range(2018, 2023)) -> DataFrame:
    """Eligible services and spend per service month and rule."""
    rows = eligible(claims, (study or Study()).with_(years=None)).where(year_range("service_date", years))
    return rows.groupBy(F.trunc("service_date", "month").alias("service_month"), "rule_code").agg(
        F.count(F.lit(1)).alias("services"), total_amount()
    )


def classification_coverage(claims: DataFrame, study: Study | None = None) -> DataFrame:
    """Share of eligible services and spend that carry a rule, per year and type."""
    rows = eligible(claims, (study or Study()).with_(years=None))
    ruled = F.col("rule_code").isNotNull()
    g = rows.groupBy("report_year", "activity_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ruled, 1)).alias("ruled_rows"),
        total_amount(),
        F.sum(F.when(ruled, F.col("amount").cast(MONEY))).cast(MONEY).alias("ruled_amount"),
    )
    return g.withColumn("ruled_share", F.col("ruled_rows") / F.col("rows"))


def approx_distinct_people(claims: DataFrame, study: Study | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct people per year and insurer.

    The person is hashed as a struct, so null parts are values.  Sketches
    merge across tasks; nothing is de-duplicated exactly.
    """
    rows = eligible(claims, study or Study())
    return rows.groupBy("report_year", "insurer_code").agg(
        F.approx_count_distinct(F.struct(*PERSON), rsd).cast("double").alias("approx_people")
    )


def approx_amount_quantiles(claims: DataFrame, study: Study | None = None) -> DataFrame:
    """Median and upper percentiles of amounts per rule and year.

    Each is the smallest amount of the group whose share of amounts at or
    below it reaches the target, found exactly by ``values_at_quantiles``
    (histogram, then one bin ranked), so no group is sorted whole and the
    answer is exact rather than sketched.
    """
    rows = eligible(claims, study or Study()).where(F.col("amount").isNotNull())
    keys = ["report_year", "rule_code"]
    at = values_at_quantiles(rows, keys, "amount", [0.5, 0.9, 0.99])
    wide = at.groupBy(*keys).agg(
        F.first("c").alias("amounts"),
        *[F.max(F.when(F.col("q") == q, F.col("value_at"))).alias(n)
          for q, n in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))],
    )
    return wide.select(*keys, F.col("amounts").cast("bigint").alias("amounts"),
                       *[F.col(n).cast("decimal(18,2)").alias(n) for n in ("p50", "p90", "p99")])


def approx_top_activities(claims: DataFrame, study: Study | None = None, share: float = 0.01) -> DataFrame:
    """Activity codes holding at least ``share`` of a year's eligible services.

    Counts per (year, code) are exact: with partial aggregation the shuffle
    carries one row per code and task, which is already as small as a
    sketch would be, so no approximation is needed.
    """
    rows = eligible(claims, study or Study())
    per = rows.groupBy("report_year", "activity_code").agg(F.count(F.lit(1)).alias("approx_services"))
    total = F.sum("approx_services").over(Window.partitionBy("report_year"))
    return (
        per.withColumn("_total", total)
        .where(F.col("activity_code").isNotNull() & (F.col("approx_services") >= F.lit(share) * F.col("_total")))
        .select("report_year", "activity_code", "approx_services")
    )


def late_reported_cost(claims: DataFrame, study: Study | None = None, years=range(2018, 2023)) -> DataFrame:
    """Eligible services and spend per service year and rule, with the part
    reported in a later report year: how late reporting moves cost out of
    the year the service happened in.  Services dated in ``years`` count,
    whatever their report year."""
    rows = eligible(claims, (study or Study()).with_(years=None)).where(year_range("service_date", years))
    late = F.col("report_year") > F.year("service_date")
    return rows.groupBy(F.year("service_date").alias("service_year"), "rule_code").agg(
        F.count(F.lit(1)).alias("services"),
        total_amount(),
        F.count(F.when(late, 1)).alias("late_services"),
        F.sum(F.when(late, F.col("amount").cast(MONEY))).cast(MONEY).alias("late_amount"),
    )
