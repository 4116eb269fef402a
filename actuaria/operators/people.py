"""Who is one person, what belongs to one treatment, and what may be published about few people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actuaria.functions.cohort import eligible
from actuaria.operators.joins import null_safe_join
from actuaria.operators.summary import MONEY
from actuaria.session import materialize
from actuaria.study import PERSON, Study


def member_identities(memberships: DataFrame) -> DataFrame:
    """Recorded identities that belong to one person: they share the document number, apart
    from spaces around it, the birth date and the sex, directly or through others.

    Such chains never leave a document number, so each number is settled in one task, which
    sees every identity and birth date of the number once, however many rows have them.
    """
    rows = memberships.where("id_number is not null").select(*PERSON, "birth_date", "sex").distinct()
    rows = rows.withColumn("number", F.trim("id_number")).withColumn("person", F.struct("id_number", "id_type"))
    rows = materialize(rows, "identities")
    identity = Window.partitionBy("number", *PERSON)
    same = Window.partitionBy("number", "birth_date", "sex")
    known = F.col("birth_date").isNotNull() & F.col("sex").isNotNull()
    while True:
        # Everyone takes over the smallest identity that they meet, until nobody finds a smaller one.
        met = rows.repartition("number").withColumn("before", F.col("person"))
        met = met.withColumn("person", F.when(known, F.min("person").over(same)).otherwise(F.col("person")))
        met = materialize(met.withColumn("person", F.min("person").over(identity)), "identities")
        rows = met.drop("before")
        if met.where("person != before").isEmpty():
            break
    people = rows.select("number", *PERSON, "person").distinct()
    count = F.count("*").over(Window.partitionBy("number", "person"))
    return people.select(*PERSON, F.col("person.id_type").alias("person_id_type"), F.col("person.id_number").alias("person_id_number"), count.alias("identities"))


def care_episodes(claims: DataFrame, study: Study | None = None, gap_days: int = 30) -> DataFrame:
    """Each person's eligible services grouped into episodes: runs of service dates at
    most ``gap_days`` apart.

    Services are added up by day and rule first, so that a person with a large share of all
    rows is a few thousand rows when their dates are put in order.
    """
    rows = eligible(claims, (study or Study()).with_(years=None)).where("id_number is not null and service_date is not null")
    rows = rows.select("claim_id", *PERSON, "service_date", "rule_code", "amount").distinct()
    days = rows.groupBy(*PERSON, "service_date", "rule_code").agg(F.count("*").alias("services"), F.sum("amount").cast(MONEY).alias("amount"))
    dates = Window.partitionBy(*PERSON).orderBy("service_date")
    starts = F.when(F.datediff("service_date", F.lag("service_date").over(dates)) <= gap_days, 0).otherwise(1)
    days = days.withColumn("starts", starts).withColumn("episode", F.sum("starts").over(dates.rangeBetween(Window.unboundedPreceding, 0)))
    by_rule = days.groupBy(*PERSON, "episode", "rule_code").agg(
        F.min("service_date").alias("start_date"), F.max("service_date").alias("end_date"), F.sum("services").alias("services"), F.sum("amount").alias("amount"))
    main = F.min(F.when(F.col("rule_code").isNotNull(), F.struct(-F.coalesce(F.col("amount"), F.lit(0)), "rule_code")))
    return by_rule.groupBy(*PERSON, "episode").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"), F.sum("services").alias("services"),
        F.sum("amount").cast(MONEY).alias("total_amount"), main["rule_code"].alias("main_rule_code")).drop("episode")


#: What published cells are split by, from the last merged to the first.
PUBLISHED = ("report_year", "insurer_code", "rule_code", "activity_code")


def publishable_summary(claims: DataFrame, study: Study | None = None, least: int = 5) -> DataFrame:
    """Eligible cost in cells of at least ``least`` people.  Smaller cells are merged over
    activities, then rules, then insurers; what is small even for a whole year is left out."""
    rows = eligible(claims, study or Study()).groupBy(*PUBLISHED, *PERSON).agg(F.count("*").alias("services"), F.sum("amount").cast(MONEY).alias("amount"))
    found = []
    for level in range(len(PUBLISHED), 0, -1):
        # One row per cell and person: counting rows counts people.
        keys, rows = list(PUBLISHED[:level]), materialize(rows, "people-of-cells")
        cells = rows.groupBy(*keys).agg(F.count("*").alias("people"), F.sum("services").alias("services"), F.sum("amount").cast(MONEY).alias("total_amount"))
        cells = materialize(cells, "cells")
        merged = [F.lit(None).cast("string").alias(c) for c in PUBLISHED[level:]]
        found.append(cells.where(F.col("people") >= least).select(F.lit(level).alias("level"), *keys, *merged, "people", "services", "total_amount"))
        small = null_safe_join(rows, cells.where(F.col("people") < least).select(*keys), keys, "left_semi")
        rows = small.groupBy(*keys[:-1], *PERSON).agg(F.sum("services").alias("services"), F.sum("amount").cast(MONEY).alias("amount"))
    result = found[0]
    for cells in found[1:]:
        result = result.union(cells)
    return result
