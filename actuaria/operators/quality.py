"""Profiling and data-quality audits of the claims tables.

Each audit is an aggregate that Spark combines partially before shuffling,
so none of them gathers a table, a person or a key into one task.  Lists in
the output (insurer codes of a person, types of a number) are collected only
after de-duplication and are bounded by small code sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actuaria.functions.columns import service_year, utc_date
from actuaria.operators.ranks import values_at_quantiles
from actuaria.operators.summary import MONEY, total_amount
from actuaria.session import materialize
from actuaria.study import PERSON


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def rows_by_service_year(df: DataFrame) -> DataFrame:
    """Rows per calendar year of service, with a null year for missing dates."""
    return df.groupBy(service_year().alias("service_year")).agg(F.count(F.lit(1)).alias("row_count"))


def rows_per_person(df: DataFrame) -> DataFrame:
    """Rows per report year and person, values exactly as stored."""
    return df.groupBy("report_year", *PERSON).agg(F.count(F.lit(1)).alias("row_count"))


def distinct_person_count(df: DataFrame) -> DataFrame:
    """Exact distinct people per report year.

    Counted over de-duplicated (year, type, number) rows, so a person with a
    null part still counts (``count(DISTINCT a, b)`` would skip them).
    """
    return (
        df.select("report_year", *PERSON).distinct()
        .groupBy("report_year").agg(F.count(F.lit(1)).alias("person_count"))
    )


def repeated_persons(sample: DataFrame) -> DataFrame:
    """People appearing on more than one row of a sample in a year."""
    return rows_per_person(sample).where(F.col("row_count") > 1)


def person_lookup(df: DataFrame, number: str) -> DataFrame:
    """Rows of one document number under each document type (exact match)."""
    return (
        df.where(F.col("id_number") == F.lit(number))
        .groupBy("id_type", "id_number").agg(F.count(F.lit(1)).alias("row_count"))
    )


def duplicate_claim_rows(df: DataFrame) -> DataFrame:
    """Service lines loaded more than once and the money they add."""
    per = df.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("amount", ignorenulls=True).alias("amount")
    )
    return per.where(F.col("copies") > 1).select(
        "claim_id", "copies",
        ((F.col("copies") - 1).cast(MONEY) * F.col("amount")).cast(MONEY).alias("extra_amount"),
    )


def claims_profile(df: DataFrame) -> DataFrame:
    """Row, null and exact distinct non-null counts of every column.

    Row and null counts are one plain aggregate, so an empty table has its
    columns too.  Distinct counts come from de-duplicated (column, value) pairs.
    """

    def as_text(field):
        # Instants become epoch microseconds, so no time zone can merge two
        # of them; every other type's text form is exact.
        c = F.col(field.name)
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            return F.unix_micros(c.cast("timestamp")).cast("string")
        return c.cast("string")

    fields = df.schema.fields
    totals = df.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(f.name).alias(f"_{i}") for i, f in enumerate(fields)])
    counts = totals.select("row_count", F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), (F.col("row_count") - F.col(f"_{i}")).alias("null_count"))
        for i, f in enumerate(fields)
    ])))
    distinct = (
        df.select(F.inline(F.array(*[F.struct(F.lit(f.name).alias("column_name"), as_text(f).alias("value")) for f in fields])))
        .where(F.col("value").isNotNull()).distinct()
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    return counts.join(distinct, "column_name", "left").select(
        "column_name", "row_count", "null_count",
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
    )


def service_report_year_gap(df: DataFrame) -> DataFrame:
    """Report year against service year, with how many years late."""
    g = df.groupBy("report_year", service_year().alias("service_year")).agg(
        F.count(F.lit(1)).alias("row_count"), total_amount()
    )
    return g.select(
        "report_year", "service_year",
        (F.col("report_year") - F.col("service_year")).cast("int").alias("years_late"),
        "row_count", "total_amount",
    )


def rows_by_load_year(df: DataFrame) -> DataFrame:
    """When each report year's rows reached the warehouse (UTC load year)."""
    return df.groupBy("report_year", F.year(utc_date("loaded_at")).alias("load_year")).agg(
        F.count(F.lit(1)).alias("row_count"), total_amount()
    )


def amount_anomalies_by_year(df: DataFrame) -> DataFrame:
    """Missing, zero and negative amounts per report year."""
    a = F.col("amount")
    return df.groupBy("report_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(a.isNull(), 1)).alias("null_amount_rows"),
        F.count(F.when(a == 0, 1)).alias("zero_rows"),
        F.count(F.when(a < 0, 1)).alias("negative_rows"),
        F.sum(F.when(a < 0, a.cast(MONEY))).cast(MONEY).alias("negative_total"),
        total_amount(),
    )


def persons_with_several_insurers(df: DataFrame) -> DataFrame:
    """People billed through two or more insurers within a report year."""
    pairs = df.where(F.col("insurer_code").isNotNull()).select(
        "report_year", *PERSON, "insurer_code"
    ).distinct()
    return (
        pairs.groupBy("report_year", *PERSON)
        .agg(F.count(F.lit(1)).alias("insurer_count"),
             F.array_sort(F.collect_list("insurer_code")).alias("insurer_codes"))
        .where(F.col("insurer_count") >= 2)
    )


def shared_id_numbers(df: DataFrame) -> DataFrame:
    """Document numbers used with two or more document types."""
    rows = df.where(F.col("id_number").isNotNull())
    per_type = rows.groupBy("id_number", "id_type").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_type.groupBy("id_number")
        .agg(F.count(F.lit(1)).alias("type_count"),
             F.array_sort(F.collect_list("id_type")).alias("id_types"),
             F.sum("n").cast("bigint").alias("row_count"))
        .where(F.col("type_count") >= 2)
    )


def insurer_name_variants(df: DataFrame) -> DataFrame:
    """Insurer codes written with more than one name."""
    pairs = df.where(F.col("insurer_code").isNotNull() & F.col("insurer_name").isNotNull()).select(
        "insurer_code", "insurer_name"
    ).distinct()
    return (
        pairs.groupBy("insurer_code")
        .agg(F.count(F.lit(1)).alias("name_count"), F.array_sort(F.collect_list("insurer_name")).alias("names"))
        .where(F.col("name_count") >= 2)
    )


def activity_label_conflicts(df: DataFrame) -> DataFrame:
    """Activity codes with several names, several rules, or ruled and unruled rows.

    Rows are first counted per code and label set, a small table from which
    the distinct labels are counted.
    """
    rows = df.where(F.col("activity_code").isNotNull())
    per = rows.groupBy("activity_code", "activity_name", "rule_code").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("activity_code").agg(
        F.countDistinct("activity_name").alias("name_count"),
        F.countDistinct("rule_code").alias("rule_count"),
        F.coalesce(F.sum(F.when(F.col("rule_code").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("unruled_rows"),
    ).where(
        (F.col("name_count") > 1) | (F.col("rule_count") > 1)
        | ((F.col("rule_count") >= 1) & (F.col("unruled_rows") > 0))
    )


def prevailing(counted: DataFrame, key: str, col: str) -> DataFrame:
    """The non-null value of ``col`` on most rows of each key, ties to the
    smallest value.  ``counted`` has a number of rows ``n`` on each row."""
    counts = counted.where(F.col(key).isNotNull() & F.col(col).isNotNull()).groupBy(key, col).agg(F.sum("n").alias("_n"))
    # The smallest struct has the most rows, then the smallest value.
    return counts.groupBy(key).agg(F.min(F.struct(-F.col("_n"), F.col(col)))[col].alias(col))


def activity_catalog(df: DataFrame) -> DataFrame:
    """One row per activity code: prevailing labels, rows and first/last year.

    Claims are read once, into a stored count per code and label set."""
    labels = ["activity_name", "activity_desc", "activity_type", "rule_code"]
    counted = materialize(
        df.where(F.col("activity_code").isNotNull()).groupBy("activity_code", *labels).agg(
            F.count(F.lit(1)).alias("n"), F.min("report_year").alias("first"), F.max("report_year").alias("last")
        ), "label-counts",
    )
    out = counted.groupBy("activity_code").agg(
        F.sum("n").alias("services"), F.min("first").alias("first_year"), F.max("last").alias("last_year")
    )
    for c in labels:
        out = out.join(prevailing(counted, "activity_code", c), "activity_code", "left")
    return out.select("activity_code", *labels, "services", "first_year", "last_year")


def amount_outliers(df: DataFrame, min_rows: int = 20, factor: int = 10) -> DataFrame:
    """Service lines billed more than ``factor`` times their activity's median.

    The median is the exact lower median (position ceil(c/2)) of the
    positive amounts of a code, over one copy of each claim, for codes with
    at least ``min_rows`` of them.  It comes from ``values_at_quantiles``,
    so a hot code (one consultation holds a tenth of all rows) is never
    sorted in one task.
    """
    # Copies of a claim are identical, so the distinct rows of the three needed
    # columns are one row per claim.
    once = materialize(df.select("claim_id", "activity_code", "amount").distinct(), "claim-amounts")
    pos = once.where(F.col("activity_code").isNotNull() & (F.col("amount") > 0))
    # Stored, so that Spark sees its size when it chooses the join.
    med = materialize(values_at_quantiles(pos, ["activity_code"], "amount", [0.5], min_count=min_rows).select(
        "activity_code", F.col("value_at").alias("median_amount")
    ), "medians")
    j = once.join(med, "activity_code")
    return j.where(F.col("amount") > F.col("median_amount") * factor).select(
        "claim_id", "activity_code", "amount", "median_amount",
        (F.col("amount").cast("double") / F.col("median_amount").cast("double")).alias("ratio"),
    )
