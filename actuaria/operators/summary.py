"""Cost and frequency summaries.

Spend is the sum of non-null amounts (null when a group has none) and
frequency is the number of rows with a non-null rule, so an unclassified
group has spend but frequency 0.  Amounts are summed as DECIMAL(28,2), which
is exact and does not depend on the order rows are combined in.  Every
summary is a single hash aggregate with partial aggregation before the
shuffle; null keys form their own groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actuaria.functions.cohort import eligible
from actuaria.functions.columns import year_start
from actuaria.study import PERSON, Study

# Grain of the studies' detailed summary, after year_start.
DETAILED_GRAIN = (
    "insurer_code", "insurer_name", "regime", "activity_code", "activity_name",
    "activity_desc", "rule_code", "rule_name",
)
# Grain of the summaries by canonical procedure code.
CANONICAL_GRAIN = ("insurer_code", "regime", "rule_code", "canonical_code")
# Grain of the per-person activity spend the unclassified audit reads.
PERSON_ACTIVITY_GRAIN = (
    "report_year", "id_type", "id_number", "activity_code", "activity_type",
    "activity_desc", "activity_name", "rule_code", "rule_name",
)
MONEY = "decimal(28,2)"


def total_amount(col: str = "amount") -> Column:
    """Exact sum of non-null amounts; null when every amount is null."""
    return F.sum(F.col(col).cast(MONEY)).cast(MONEY).alias("total_amount")


def rule_frequency(col: str = "rule_code") -> Column:
    """Rows with a non-null rule."""
    return F.count(F.col(col)).alias("frequency")


def by_year_start(df: DataFrame, grain: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """Aggregate on the integer report year plus ``grain``, then turn the year
    into its 1 January date (one conversion per group, not per row)."""
    out = df.groupBy("report_year", *grain).agg(*measures)
    return out.select(year_start("report_year").alias("year_start"), *grain, *[
        c for c in out.columns if c not in ("report_year", *grain)
    ])


def detailed_summary(rows: DataFrame) -> DataFrame:
    """Spend and frequency at the detailed grain, one row per year_start and
    the eight label columns."""
    return by_year_start(rows, DETAILED_GRAIN, [total_amount(), rule_frequency()])


def population_summary(claims: DataFrame) -> DataFrame:
    """The detailed summary over every claims row, with no filter."""
    return detailed_summary(claims)


def cohort_summary(claims: DataFrame, study: Study | None = None) -> DataFrame:
    """The detailed summary over the eligible cohort, any report year."""
    study = (study or Study()).with_(years=None)
    return detailed_summary(eligible(claims, study))


def canonical_summary(rows: DataFrame, with_rule_name: bool = False) -> DataFrame:
    """Spend and frequency by year, insurer, regime, rule and canonical code
    (plus rule name for the population form)."""
    grain = list(CANONICAL_GRAIN) + (["rule_name"] if with_rule_name else [])
    return by_year_start(rows, grain, [total_amount(), rule_frequency()])


def person_activity_spend(claims: DataFrame, study: Study | None = None) -> DataFrame:
    """Eligible spend per report year, person, activity and rule."""
    study = (study or Study()).with_(years=None)
    return eligible(claims, study).groupBy(*PERSON_ACTIVITY_GRAIN).agg(total_amount())


def unclassified_audit(claims: DataFrame, study: Study | None = None) -> DataFrame:
    """Person-activity spend groups that carry no rule."""
    return person_activity_spend(claims, study).where(F.col("rule_code").isNull())


def spend_by_insurer(claims: DataFrame, study: Study | None = None) -> DataFrame:
    """Total eligible spend per insurer name as stored."""
    study = (study or Study()).with_(years=None)
    return eligible(claims, study).groupBy("insurer_name").agg(total_amount())


def frequency_by_insurer(claims: DataFrame, study: Study | None = None) -> DataFrame:
    """Eligible rows with a rule, per insurer code."""
    study = (study or Study()).with_(years=None)
    return eligible(claims, study).groupBy("insurer_code").agg(rule_frequency())


def insurer_figures(claims: DataFrame, study: Study | None = None) -> DataFrame:
    """Eligible spend and rows with a rule of each insurer, by name and by code,
    from one pass over the claims.  ``known_by`` says which of the two ``insurer`` is."""
    rows = eligible(claims, (study or Study()).with_(years=None))
    both = rows.groupingSets([["insurer_name"], ["insurer_code"]], "insurer_name", "insurer_code").agg(
        F.grouping("insurer_name").alias("by_code"), total_amount(), rule_frequency())
    known_by = F.when(F.col("by_code") == 1, "insurer_code").otherwise("insurer_name").alias("known_by")
    insurer = F.when(F.col("by_code") == 1, F.col("insurer_code")).otherwise(F.col("insurer_name")).alias("insurer")
    return both.select(known_by, insurer, "total_amount", "frequency")


def annual_spend_per_person(claims: DataFrame, study: Study | None = None) -> DataFrame:
    """True annual eligible spend and use of every person in the study years."""
    study = study or Study()
    return eligible(claims, study).groupBy("report_year", *PERSON).agg(
        F.count(F.lit(1)).alias("services"),
        F.count(F.col("rule_code")).alias("classified_services"),
        total_amount(),
    )


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Positional union that removes duplicate rows, as SQL UNION does."""
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out.distinct()
