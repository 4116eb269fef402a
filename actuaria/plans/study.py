"""The premium-sufficiency studies as single Spark plans.

All study years are drawn and summarised in one plan (the year is part of
every window and group key), so the fact table is scanned once per study
instead of once per year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actuaria.functions.cohort import eligible
from actuaria.operators.classify import classify_any_version
from actuaria.operators.joins import null_safe_join
from actuaria.operators.sampling import (
    draw_by_size,
    draw_one_record,
    drawn_rows,
    people_of,
    pick_rows,
    sample_one_record,
)
from actuaria.operators.summary import (
    DETAILED_GRAIN,
    MONEY,
    annual_spend_per_person,
    by_year_start,
    canonical_summary,
    detailed_summary,
    rule_frequency,
    total_amount,
)
from actuaria.session import materialize
from actuaria.study import STUDY_YEARS, Study


def sample_study(claims: DataFrame, study: Study, method: str = "auto") -> DataFrame:
    """Flagship: ``n`` eligible people per year with one claim each,
    summarised at the detailed grain and stacked over the study years.

    The years are disjoint groups of one aggregate, so the stacked result
    needs no duplicate-removing union.
    """
    return detailed_summary(sample_one_record(claims, study, method=method))


def size_seed(seed: str, size: int) -> str:
    """Seed text of one sample size, so each size is its own draw."""
    return f"{seed}-{int(size)}"


def size_samples(claims: DataFrame, study: Study, sizes: Sequence[int], people: DataFrame | None = None) -> DataFrame:
    """One-record samples of every size, stacked with a ``sample_size``
    column; each size is its own draw (seed text 'seed-size') and all are
    drawn in one pass, with the size as a group key."""
    rows = eligible(claims, study)
    if people is None:
        people = materialize(people_of(rows), "people")
    return draw_by_size(rows, {int(m): size_seed(study.seed, m) for m in sizes}, people=people)


def sized_summary(samples: DataFrame) -> DataFrame:
    """Detailed summary of stacked samples, kept apart per sample size."""
    out = by_year_start(samples, ["sample_size", *DETAILED_GRAIN], [total_amount(), rule_frequency()])
    return out.select("sample_size", "year_start", *[c for c in out.columns if c not in ("sample_size", "year_start")])


def sample_study_by_size(claims: DataFrame, study: Study, sizes: Sequence[int]) -> DataFrame:
    """The flagship study drawn independently for each sample size, stacked
    with the size as a column."""
    return sized_summary(size_samples(claims, study, sizes))


def full_history_summary(claims: DataFrame, study: Study, method: str = "auto") -> DataFrame:
    """Detailed summary over every eligible row of the people the flagship
    study draws (people as in sample_study, all their eligible rows kept)."""
    rows = eligible(claims, study)
    return detailed_summary(drawn_rows(rows, study.n, study.seed, null_safe=True, method=method))


def classify_claims(raw: DataFrame, crosswalk: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """Raw services of the study's service years, classified by any version."""
    return classify_any_version(raw, crosswalk, years)


def classified_study(raw: DataFrame, crosswalk: DataFrame, study: Study, method: str = "auto") -> DataFrame:
    """Classify, draw ``n`` people per report year with all their classified
    services, and summarise by canonical procedure."""
    classified = classify_any_version(raw, crosswalk).where(F.col("report_year").isin(list(study.years)))
    return canonical_summary(drawn_rows(classified, study.n, study.seed, method=method))


CLASSIFIED_SAMPLE_COLUMNS = (
    "report_year", "id_type", "id_number", "insurer_code", "regime", "amount",
    "canonical_code", "rule_code", "rule_name",
)


def classified_one_record_sample(
    raw: DataFrame, crosswalk: DataFrame, study: Study, method: str = "auto"
) -> DataFrame:
    """``n`` people per report year with one classified service each.

    The kept service has the lowest MD5 of 'seed/row/claim_id/canonical_code'
    (a claim matched to two procedures is two candidates), ties broken by
    rule code and name.
    """
    classified = classify_any_version(raw, crosswalk).where(F.col("report_year").isin(list(study.years)))
    return draw_one_record(
        classified, study.n, study.seed, row_parts=("claim_id", "canonical_code"),
        columns=CLASSIFIED_SAMPLE_COLUMNS, row_ties=("rule_code", "rule_name"), method=method,
    )


def classified_one_record_study(
    raw: DataFrame, crosswalk: DataFrame, study: Study, method: str = "auto"
) -> DataFrame:
    """Classify, draw ``n`` people per report year with one classified
    service each, and summarise by canonical procedure."""
    return canonical_summary(classified_one_record_sample(raw, crosswalk, study, method=method))


def _compare(pop: DataFrame, smp: DataFrame | None) -> DataFrame:
    """Expanded sample spend and its error; ``smp`` None means ``pop``
    already carries the sample columns."""
    j = pop if smp is None else pop.join(smp, "report_year", "left")
    j = j.fillna(0, subset=["sample_people"])
    expanded = F.when(
        (F.col("sample_people") > 0) & F.col("sample_total").isNotNull(),
        F.col("sample_total").cast("double") * F.col("population_people").cast("double")
        / F.col("sample_people").cast("double"),
    )
    err = F.when(
        F.col("population_total").isNotNull() & (F.col("population_total") != 0),
        (F.col("expanded_total") - F.col("population_total").cast("double"))
        / F.col("population_total").cast("double"),
    )
    out = j.withColumn("expanded_total", expanded).withColumn("relative_error", err)
    cols = ["report_year", "population_people", "population_total", "sample_people",
            "sample_total", "expanded_total", "relative_error"]
    return out.select(*(["sample_size"] if "sample_size" in out.columns else []), *cols)


def sample_vs_population(claims: DataFrame, study: Study, method: str = "auto") -> DataFrame:
    """Per year, the one-claim sample's expanded spend against the eligible
    population's spend; people are drawn from the stored population."""
    people = materialize(annual_spend_per_person(claims, study), "people")
    sample = draw_one_record(eligible(claims, study), study.n, study.seed, method=method, people=people)
    smp = sample.groupBy("report_year").agg(
        F.count(F.lit(1)).alias("sample_people"), total_amount().alias("sample_total")
    )
    return _compare(_population(people), smp)


def _population(people: DataFrame) -> DataFrame:
    """Eligible people and spend per year from each person's annual spend."""
    return people.groupBy("report_year").agg(
        F.count(F.lit(1)).alias("population_people"),
        F.sum("total_amount").cast(MONEY).alias("population_total"),
    )


def sample_size_error(claims: DataFrame, study: Study, sizes: Sequence[int]) -> DataFrame:
    """sample_vs_population for each candidate size, with the size's own seed."""
    people = materialize(annual_spend_per_person(claims, study), "people")
    smp = size_samples(claims, study, sizes, people=people).groupBy("sample_size", "report_year").agg(
        F.count(F.lit(1)).alias("sample_people"), total_amount().alias("sample_total")
    )
    # One population row per year and size (a handful of rows).
    pop = _population(people).withColumn("sample_size", F.explode(F.array(*[F.lit(int(m)).cast("bigint") for m in sizes])))
    j = pop.join(smp, ["sample_size", "report_year"], "left")
    return _compare(j, None).select("sample_size", "report_year", "population_people", "population_total",
                                    "sample_people", "sample_total", "expanded_total", "relative_error")


def rule_mix_error(claims: DataFrame, study: Study, sizes: Sequence[int]) -> DataFrame:
    """For each sample size, year and rule (null is a rule of its own), the
    rule's share of spend in the one-claim sample against its share of the
    eligible population's spend: how well a sample of that size reproduces
    the mix of service groups that a premium is priced on.

    Shares are of non-null amounts and null when the year's total is null or
    zero; share_error = sample_share - population_share, with a missing side
    counted as a share of 0.
    """
    def shares(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        per = df.groupBy(*keys, "rule_code").agg(F.sum(F.col("amount").cast(MONEY)).alias("_s"))
        year_keys = [k for k in keys]
        tot = F.sum("_s").over(Window.partitionBy(*year_keys))
        return per.select(*keys, "rule_code", F.when(tot != 0, F.col("_s").cast("double") / tot.cast("double")).alias(name))

    pop = shares(eligible(claims, study), ["report_year"], "population_share")
    smp = shares(size_samples(claims, study, sizes), ["sample_size", "report_year"], "sample_share")
    pop = pop.withColumn("sample_size", F.explode(F.array(*[F.lit(int(m)).cast("bigint") for m in sizes])))
    keys = ["sample_size", "report_year", "rule_code"]
    # A sample lies inside its population, so no key is only on the right.
    j = null_safe_join(pop, smp, keys, "left")
    err = F.coalesce(F.col("sample_share"), F.lit(0.0)) - F.coalesce(F.col("population_share"), F.lit(0.0))
    return j.select(*keys, "population_share", "sample_share", err.alias("share_error"))


def one_record_bias(claims: DataFrame, study: Study, method: str = "auto") -> DataFrame:
    """Per year, the one-claim sample's spend against the full eligible spend
    of the same people, showing how much one claim per person misses."""
    theirs = drawn_rows(eligible(claims, study), study.n, study.seed, null_safe=True, method=method)
    j = pick_rows(theirs, [(study.seed, F.lit(True))]).groupBy("report_year").agg(
        F.count(F.lit(1)).alias("sampled_people"),
        F.sum(F.col("_pick0.amount").cast(MONEY)).cast(MONEY).alias("one_record_total"),
        F.sum("_person_total").cast(MONEY).alias("full_total"),
        F.sum("_services").alias("full_services"),
    )
    ratio = F.when(
        F.col("one_record_total").isNotNull() & (F.col("one_record_total") != 0),
        F.col("full_total").cast("double") / F.col("one_record_total").cast("double"),
    )
    return j.select("report_year", "sampled_people", "one_record_total", "full_total",
                    "full_services", ratio.alias("ratio"))
