"""Study jobs that store their results.

Each job writes its deliverables under an output folder (on a cluster, a
shared file system or object store) with overwrite semantics, and every
later stage reads the stored table rather than recomputing from the fact
table.  Draws are keyed by MD5 priorities, so rerunning a stopped job
rewrites byte-for-byte the same rows, and a study's finished steps are not
computed again (``plans.runs``).  Per-year tables are the year
partitions of one partitioned table: each is written, read and replaced on
its own, and one pass over the fact table serves every year.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.functions.cohort import eligible
from actuaria.operators.classify import classify_any_version
from actuaria.operators.cleaning import check_claims, unify_names
from actuaria.operators.premiums import draw_members, sufficiency_of_sample
from actuaria.operators.sampling import drawn_rows, sample_one_record
from actuaria.operators.summary import (
    PERSON_ACTIVITY_GRAIN,
    canonical_summary,
    cohort_summary,
    detailed_summary,
    person_activity_spend,
    population_summary,
    union_distinct,
)
from actuaria.plans.runs import Run
from actuaria.plans.study import classified_one_record_sample, size_samples, sized_summary
from actuaria.session import materialize
from actuaria.sources.catalog import drop_table, replace_table, truncate_table, write_path
from actuaria.sources.tables import CLAIMS_RAW_SCHEMA, CLAIMS_SCHEMA, CROSSWALK_SCHEMA, require_columns
from actuaria.study import PERSON, Study


log = logging.getLogger(__name__)


def run_sample_study(spark: SparkSession, claims: DataFrame, out: str, study: Study) -> DataFrame:
    """Flagship study with its tables: per-year samples, per-year summaries
    and the stacked summary.  Returns the stored stacked summary."""
    require_columns(claims, CLAIMS_SCHEMA, "claims")
    run = Run(spark, out, study, [claims])
    sample = run.store("sample", lambda: sample_one_record(claims, study), ["report_year"], compact=True)
    summary = detailed_summary(sample)
    by_year = run.store("summary_by_year", lambda: summary, ["year_start"], compact=True)
    return run.store("summary", lambda: by_year.select(*summary.columns))


def run_sample_study_by_size(
    spark: SparkSession, claims: DataFrame, out: str, study: Study, sizes: Sequence[int]
) -> DataFrame:
    """The flagship study per sample size.  Samples are stored partitioned by
    size and year, summaries by size and year, and the stacked summary by
    size (one stacked table per size).  The fact table is read once for all
    sizes and every size is drawn in the same pass."""
    require_columns(claims, CLAIMS_SCHEMA, "claims")
    run = Run(spark, out, study, [claims], sizes=list(sizes))
    sample = run.store("sample", lambda: size_samples(claims, study, sizes), ["sample_size", "report_year"], compact=True)
    summary = sized_summary(sample)
    by_year = run.store("summary_by_year", lambda: summary, ["sample_size", "year_start"], compact=True)
    stacked = run.store("summary", lambda: by_year.select(*summary.columns), ["sample_size"], compact=True)
    return stacked.select(*summary.columns)


def run_study_union(spark: SparkSession, claims: DataFrame, out: str, study: Study, runs: Sequence[Sequence[int]]) -> DataFrame:
    """The flagship study as separate runs, each of some years, and their
    summaries stacked into one table.  Years that runs share are drawn alike,
    so their rows are equal and count once.  A run that is stored already is read."""
    years = sorted({tuple(sorted(set(own))) for own in runs})
    stored = [run_sample_study(spark, claims, f"{out}/years-{'-'.join(map(str, own))}", study.with_(years=own)) for own in years]
    write_path(union_distinct(*stored), f"{out}/stacked")
    return spark.read.parquet(f"{out}/stacked")


def run_sampled_sufficiency(spark: SparkSession, claims: DataFrame, memberships: DataFrame, out: str, study: Study) -> DataFrame:
    """Store each year's drawn members with their premium and cost, and estimate the
    sufficiency ratio from them."""
    run = Run(spark, out, study, [claims, memberships])
    return sufficiency_of_sample(run.store("members", lambda: draw_members(claims, memberships, study), ["report_year"], compact=True))


def run_classification(spark: SparkSession, raw: DataFrame, crosswalk: DataFrame, out: str) -> DataFrame:
    """Classify raw services and store the classified table (replacing it)."""
    require_columns(raw, CLAIMS_RAW_SCHEMA, "claims_raw")
    require_columns(crosswalk, CROSSWALK_SCHEMA, "crosswalk")
    return Run(spark, out, None, [raw, crosswalk]).store("classified", lambda: classify_any_version(raw, crosswalk))


def run_classified_study(
    spark: SparkSession, raw: DataFrame, crosswalk: DataFrame, out: str, study: Study
) -> DataFrame:
    """Classified table, per-year full-history samples, canonical summary.  Another
    study of the same services keeps the classified table."""
    classified = run_classification(spark, raw, crosswalk, out).where(
        F.col("report_year").isin(list(study.years))
    )
    run = Run(spark, out, study, [raw, crosswalk])
    history = run.store("full_history", lambda: drawn_rows(classified, study.n, study.seed), ["report_year"])
    return run.store("summary", lambda: canonical_summary(history))


def run_classified_one_record_study(
    spark: SparkSession, raw: DataFrame, crosswalk: DataFrame, out: str, study: Study
) -> DataFrame:
    """Per-year samples of one classified service per person and per-year
    canonical summaries; returns the stored summaries of all years."""
    require_columns(raw, CLAIMS_RAW_SCHEMA, "claims_raw")
    require_columns(crosswalk, CROSSWALK_SCHEMA, "crosswalk")
    run = Run(spark, out, study, [raw, crosswalk])
    sample = run.store("sample", lambda: classified_one_record_sample(raw, crosswalk, study), ["report_year"], compact=True)
    summary = canonical_summary(sample)
    return run.store("summary", lambda: summary, ["year_start"], compact=True).select(*summary.columns)


def run_standardise(spark: SparkSession, claims: DataFrame, out: str) -> DataFrame:
    """Store the clean claims, and the unusable ones with the reason under
    ``quarantine``.  Returns the stored clean claims."""
    require_columns(claims, CLAIMS_SCHEMA, "claims")
    checked = materialize(check_claims(claims), "checked-claims")
    write_path(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    write_path(unify_names(checked.where(F.col("reason").isNull()).drop("reason")), f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def run_cohort_extract(
    spark: SparkSession, claims: DataFrame, out: str, study: Study | None = None, table: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Store the eligible services of the study years as catalog table ``table``, by
    year, with each person's services in one bucket.  Whatever groups or joins the
    table by person needs no shuffle."""
    require_columns(claims, CLAIMS_SCHEMA, "claims")
    rows, table = eligible(claims, study or Study()), table or f"cohort_{md5(out.encode()).hexdigest()[:12]}"
    replace_table(rows, table, ["report_year"], bucket_by=PERSON, buckets=buckets, path=f"{out}/cohort")
    return spark.table(table).select(*claims.columns)


def run_sorted_spend(spark: SparkSession, claims: DataFrame, out: str, study: Study | None = None) -> DataFrame:
    """Store the audit's spend per person and activity in ascending report year, within
    each file and from file to file, and return it in that order."""
    spend = materialize(person_activity_spend(claims, study), "person-activity-spend")
    # All keys take part in the order, so that a year is split over many tasks.
    write_path(spend.orderBy(*PERSON_ACTIVITY_GRAIN), f"{out}/by_year")
    # Large files are read by several tasks and small ones together, so reading needs its own order.
    return spark.read.parquet(f"{out}/by_year").orderBy(*PERSON_ACTIVITY_GRAIN)


def run_population_summary(spark: SparkSession, claims: DataFrame, out: str) -> DataFrame:
    write_path(population_summary(claims), f"{out}/population_summary")
    return spark.read.parquet(f"{out}/population_summary")


def run_cohort_summary(spark: SparkSession, claims: DataFrame, out: str, study: Study | None = None) -> DataFrame:
    write_path(cohort_summary(claims, study), f"{out}/cohort_summary")
    return spark.read.parquet(f"{out}/cohort_summary")


def run_unclassified_audit(spark: SparkSession, claims: DataFrame, table: str, study: Study | None = None):
    """Store person-activity spend as catalog table ``table``, read the rows
    without a rule and their count, then empty and drop the table.

    The audit is read (and its count taken) before the table is emptied.
    Returns (unclassified rows as a stored-independent DataFrame, count).
    """
    replace_table(person_activity_spend(claims, study), table)
    audit = spark.table(table).where(F.col("rule_code").isNull())
    kept = materialize(audit, "unclassified-audit")
    count = kept.count()
    if count:
        log.warning("%d groups of services have no rule", count)
    truncate_table(spark, table)
    drop_table(spark, table)
    return kept, count
