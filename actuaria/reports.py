"""Ready-to-run reports: each takes a SparkSession and the folder holding the
``claims``, ``claims_raw`` and ``crosswalk`` Parquet tables, and returns the
report as a DataFrame, using the studies' standard parameters.

Reports that the studies store (samples, summaries, extracts) run the job
that writes them under a fresh folder of the shared checkpoint location and
return the stored table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.operators import classify as cls
from actuaria.operators import metrics as met
from actuaria.operators import people as ppl
from actuaria.operators import premiums as prem
from actuaria.operators import quality as qa
from actuaria.operators import sampling as smp
from actuaria.operators import summary as summ
from actuaria.plans import estimation as est
from actuaria.plans import jobs
from actuaria.plans import learning as ml
from actuaria.plans import study as st
from actuaria.session import checkpoint_root, output_path, run_name
from actuaria.sources import catalog
from actuaria.sources.tables import CLAIMS_RAW_SCHEMA, describe, read_table
from actuaria.streaming import jobs as stream
from actuaria.streaming import parts
from actuaria.study import STUDY_YEARS, Study

# Standard parameters of the studies.
SEED = "42"
STUDY_N = 1_000_000          # people per year in the flagship study
HISTORY_N = 500_000          # people per year in full-history samples
SIZES = (500_000, 1_000_000, 2_000_000, 4_000_000)
PREVIEW_ROWS = 10
LOOKUP_NUMBER = "0000000000"
LIFECYCLE_N = 100


def _claims(spark, d):
    return read_table(spark, d, "claims")


def _raw(spark, d):
    return read_table(spark, d, "claims_raw")


def _crosswalk(spark, d):
    return read_table(spark, d, "crosswalk")


def _study(n=STUDY_N) -> Study:
    return Study(n=n, seed=SEED)


# Samples and studies ---------------------------------------------------------

def sample_study(spark: SparkSession, d: str, study: Study | None = None) -> DataFrame:
    """Flagship study: n eligible people per study year, one claim each, summarised at
    the detailed grain and stacked over the years; stores per-year samples, per-year
    summaries and the stacked summary."""
    return jobs.run_sample_study(spark, _claims(spark, d), output_path(spark, "sample_study"), study or _study())


def sample_study_by_size(spark: SparkSession, d: str, study: Study | None = None) -> DataFrame:
    """The flagship study repeated for 0.5, 1, 2 and 4 million people per year, each
    size its own draw, to judge which sample size suffices; stores one stacked summary
    per size."""
    out = output_path(spark, "sample_study_by_size")
    return jobs.run_sample_study_by_size(spark, _claims(spark, d), out, study or _study(), SIZES)


def union_years(spark: SparkSession, d: str, study: Study | None = None, runs: Sequence[Sequence[int]] = tuple((y,) for y in STUDY_YEARS)) -> DataFrame:
    """The flagship study as separate runs, one for each study year, and their stored
    summaries stacked into one table; years that runs share count once."""
    return jobs.run_study_union(spark, _claims(spark, d), output_path(spark, "union_years"), study or _study(), runs)


def sample_one_record(spark: SparkSession, d: str, study: Study | None = None) -> DataFrame:
    """The flagship study's stored sample: n eligible people per year with one whole
    claim each, one table partition per year."""
    out = output_path(spark, "sample_one_record")
    catalog.write_path(smp.sample_one_record(_claims(spark, d), study or _study()), out, ["report_year"], compact=True)
    return spark.read.parquet(out).select(*smp.SAMPLE_COLUMNS)


def sample_per_insurer(spark: SparkSession, d: str, study: Study | None = None) -> DataFrame:
    """n eligible people per year within each study insurer, one claim each, for
    insurer-level premium studies."""
    return smp.sample_per_insurer(_claims(spark, d), study or _study())


def sample_roster(spark: SparkSession, d: str) -> DataFrame:
    """n distinct people per report year drawn from all services: the roster that full-
    history samples are built on."""
    return smp.sample_roster(_claims(spark, d), HISTORY_N, SEED, STUDY_YEARS)


def sample_full_history(spark: SparkSession, d: str) -> DataFrame:
    """Every service of the year of each roster person, repeats kept: the true annual
    use of sampled people; stored per year."""
    out = output_path(spark, "sample_full_history")
    catalog.write_path(smp.sample_full_history(_claims(spark, d), HISTORY_N, SEED, STUDY_YEARS), out, ["report_year"])
    return spark.read.parquet(out).select(*smp.FULL_HISTORY_COLUMNS)


def sample_distinct_history(spark: SparkSession, d: str) -> DataFrame:
    """The full-history sample with rows identical in every column collapsed to one."""
    return smp.sample_distinct_history(_claims(spark, d), HISTORY_N, SEED, STUDY_YEARS)


def full_history_summary(spark: SparkSession, d: str, study: Study | None = None) -> DataFrame:
    """Detailed summary over all eligible services of the people the flagship study
    draws, instead of one claim each."""
    return st.full_history_summary(_claims(spark, d), study or _study())


def one_record_bias(spark: SparkSession, d: str, study: Study | None = None) -> DataFrame:
    """Per year, the one-claim sample's spend against the full eligible spend of the
    same people: how much one claim per person misses."""
    return st.one_record_bias(_claims(spark, d), study or _study())


def sample_vs_population(spark: SparkSession, d: str, study: Study | None = None) -> DataFrame:
    """Per year, the flagship sample's spend expanded to the population against the
    eligible population's actual spend."""
    return st.sample_vs_population(_claims(spark, d), study or _study())


def sample_size_error(spark: SparkSession, d: str, study: Study | None = None) -> DataFrame:
    """The expansion error of the one-claim sample for each candidate sample size."""
    return st.sample_size_error(_claims(spark, d), study or _study(), SIZES)


def rule_mix_error(spark: SparkSession, d: str, study: Study | None = None) -> DataFrame:
    """For each candidate sample size, year and service-group rule, the rule's
    share of spend in the one-claim sample against its share in the eligible
    population: whether a sample of that size reproduces the service mix."""
    return st.rule_mix_error(_claims(spark, d), study or _study(), SIZES)


def adequate_sample_size(spark: SparkSession, d: str, study: Study | None = None) -> DataFrame:
    """Smallest size on a doubling ladder (100, 200, 400, ...) whose mean annual spend
    per person is within 2% of the population's."""
    return est.adequate_sample_size(_claims(spark, d), study or _study())


def bootstrap_spend_interval(spark: SparkSession, d: str, study: Study | None = None) -> DataFrame:
    """Bootstrap confidence interval of mean annual spend per sampled person, per study
    year."""
    return est.bootstrap_spend_interval(_claims(spark, d), study or _study())


def repeated_persons(spark: SparkSession, d: str, study: Study | None = None) -> DataFrame:
    """People appearing twice in a year of the one-claim sample; a correct draw gives no
    rows."""
    return qa.repeated_persons(smp.sample_one_record(_claims(spark, d), study or _study()))


# Classification ----------------------------------------------------------------

def classify_claims(spark: SparkSession, d: str) -> DataFrame:
    """Raw services of 2018-2022 classified through the crosswalk (any catalogue
    version, every match kept, labels defaulted); stores the classified table."""
    return jobs.run_classification(spark, _raw(spark, d), _crosswalk(spark, d), output_path(spark, "classify"))


def classified_study(spark: SparkSession, d: str, study: Study | None = None) -> DataFrame:
    """Classify raw services, draw n people per report year with all their classified
    services, and summarise spend by canonical procedure."""
    out = output_path(spark, "classified_study")
    return jobs.run_classified_study(spark, _raw(spark, d), _crosswalk(spark, d), out, study or _study(HISTORY_N))


def classified_one_record_study(spark: SparkSession, d: str) -> DataFrame:
    """Classify raw services, draw n people per report year (2020-2022) with one
    classified service each, and summarise by canonical procedure."""
    study = Study(years=(2020, 2021, 2022), n=HISTORY_N, seed=SEED)
    out = output_path(spark, "classified_one_record_study")
    return jobs.run_classified_one_record_study(spark, _raw(spark, d), _crosswalk(spark, d), out, study)


def reclassify_year(spark: SparkSession, d: str) -> DataFrame:
    """Report year 2022 reclassified against the 2022 catalogue column only, replacing
    earlier labels."""
    return cls.classify_one_version(_raw(spark, d), _crosswalk(spark, d), 2022, "code_202202")


def canonical_population_summary(spark: SparkSession, d: str) -> DataFrame:
    """Spend and frequency of every classified raw service by year, insurer, regime,
    rule and canonical procedure, fan-out copies included."""
    classified = cls.classify_any_version(_raw(spark, d), _crosswalk(spark, d))
    out = output_path(spark, "canonical_population_summary")
    catalog.write_path(summ.canonical_summary(classified, with_rule_name=True), out)
    return spark.read.parquet(out)


def unmatched_activity_codes(spark: SparkSession, d: str) -> DataFrame:
    """Raw activity codes that no catalogue version lists, with their rows and spend."""
    return cls.unmatched_activity_codes(_raw(spark, d), _crosswalk(spark, d))


def crosswalk_split_codes(spark: SparkSession, d: str) -> DataFrame:
    """Codes listed under more than one canonical procedure, which make classification
    multiply claims."""
    return cls.crosswalk_split_codes(_crosswalk(spark, d))


def crosswalk_version_changes(spark: SparkSession, d: str) -> DataFrame:
    """Procedures added, removed, changed or kept between consecutive catalogue
    versions."""
    return cls.crosswalk_version_changes(_crosswalk(spark, d))


def stale_version_codes(spark: SparkSession, d: str) -> DataFrame:
    """Raw services coded with a catalogue version other than the one in force in their
    service year."""
    return cls.stale_version_codes(_raw(spark, d), _crosswalk(spark, d))


def claims_rule_mismatch(spark: SparkSession, d: str) -> DataFrame:
    """Claims whose stored rule matches none of the crosswalk rules listed for their
    code."""
    return cls.claims_rule_mismatch(_claims(spark, d), _crosswalk(spark, d))


# Summaries ---------------------------------------------------------------------

def population_summary(spark: SparkSession, d: str) -> DataFrame:
    """Cost and frequency of every claims row at the detailed grain, with no filter;
    stored."""
    return jobs.run_population_summary(spark, _claims(spark, d), output_path(spark, "population_summary"))


def cohort_summary(spark: SparkSession, d: str) -> DataFrame:
    """Cost and frequency of all eligible services, any report year, at the detailed
    grain; stored."""
    return jobs.run_cohort_summary(spark, _claims(spark, d), output_path(spark, "cohort_summary"))


def person_activity_spend(spark: SparkSession, d: str) -> DataFrame:
    """Eligible spend per report year, person, activity and rule: the table the
    unclassified audit reads; stored."""
    out = output_path(spark, "person_activity_spend")
    catalog.write_path(summ.person_activity_spend(_claims(spark, d)), out)
    return spark.read.parquet(out)


def sort_by_year(spark: SparkSession, d: str) -> DataFrame:
    """The same spend stored and returned in ascending report year, so that each year's
    rows lie together."""
    return jobs.run_sorted_spend(spark, _claims(spark, d), output_path(spark, "sort_by_year"))


def unclassified_audit(spark: SparkSession, d: str) -> DataFrame:
    """Each eligible person's spend on activities without a service-group rule, per
    report year; the audit table is read before it is emptied and dropped."""
    table = f"person_activity_audit_{uuid.uuid4().hex[:10]}"
    rows, _count = jobs.run_unclassified_audit(spark, _claims(spark, d), table)
    return rows


def spend_by_insurer(spark: SparkSession, d: str) -> DataFrame:
    """Total eligible spend per insurer name as stored."""
    return summ.spend_by_insurer(_claims(spark, d))


def frequency_by_insurer(spark: SparkSession, d: str) -> DataFrame:
    """Eligible services carrying a rule, per insurer code."""
    return summ.frequency_by_insurer(_claims(spark, d))


def insurer_figures(spark: SparkSession, d: str) -> DataFrame:
    """Both figures above for every insurer, by name and by code, from one pass."""
    return summ.insurer_figures(_claims(spark, d))


def annual_spend_per_person(spark: SparkSession, d: str) -> DataFrame:
    """True annual eligible spend and service counts of every person in the study years."""
    return summ.annual_spend_per_person(_claims(spark, d))


def cohort_claims_extract(spark: SparkSession, d: str) -> DataFrame:
    """The eligible services of the study years stored as their own table, by report year
    and bucketed by person, the input every sample reads."""
    return jobs.run_cohort_extract(spark, _claims(spark, d), output_path(spark, "cohort_extract"))


# Actuarial figures -------------------------------------------------------------

def per_capita_cost_by_rule(spark, d):
    """Annual spend per eligible member for each service-group rule: the core figure for
    pricing premiums."""
    return met.per_capita_cost_by_rule(_claims(spark, d))


def rule_frequency_and_severity(spark, d):
    """Uses per thousand members and average cost per use for each classified service
    group and year."""
    return met.rule_frequency_and_severity(_claims(spark, d))


def yearly_spend_growth(spark, d):
    """Year-over-year change in eligible spend for each service-group rule."""
    return met.yearly_spend_growth(_claims(spark, d))


def insurer_year_share(spark, d):
    """Each study insurer's share of the year's eligible spend, with its people."""
    return met.insurer_year_share(_claims(spark, d))


def top_activities_by_spend(spark, d):
    """The ten activities with the highest eligible spend in each study year."""
    return met.top_activities_by_spend(_claims(spark, d))


def top_cost_persons(spark, d):
    """The hundred people with the highest eligible annual spend in each study year."""
    return met.top_cost_persons(_claims(spark, d))


def eligible_population_by_year(spark, d):
    """Size of the sampling frame: eligible people, services and spend per study year
    and insurer."""
    return met.eligible_population_by_year(_claims(spark, d))


def person_year_retention(spark, d):
    """How many eligible people of a year were also eligible the year before."""
    return met.person_year_retention(_claims(spark, d))


def monthly_service_trend(spark, d):
    """Monthly eligible services and spend by service-group rule, by date of service."""
    return met.monthly_service_trend(_claims(spark, d))


def classification_coverage(spark, d):
    """Share of eligible services and spend that carry a service-group rule, by year and
    activity type."""
    return met.classification_coverage(_claims(spark, d))


def late_reported_cost(spark, d):
    """Eligible services and spend per service year and rule, with the part reported in
    a later report year."""
    return met.late_reported_cost(_claims(spark, d))


def approx_distinct_people(spark, d):
    """Estimated distinct eligible people per study year and insurer (HyperLogLog), for
    when exact counting is too costly."""
    return met.approx_distinct_people(_claims(spark, d))


def approx_amount_quantiles(spark, d):
    """Median and upper percentiles of billed amounts per service-group rule and study
    year."""
    return met.approx_amount_quantiles(_claims(spark, d))


def approx_top_activities(spark, d):
    """Activity codes holding at least one percent of a study year's eligible services."""
    return met.approx_top_activities(_claims(spark, d))


# Quality audits ----------------------------------------------------------------

def row_count(spark, d):
    """Rows of the claims table, repeats included."""
    return qa.row_count(_claims(spark, d))


def rows_by_service_year(spark, d):
    """Claims per calendar year of service, including rows without a service date."""
    return qa.rows_by_service_year(_claims(spark, d))


def rows_per_person(spark, d):
    """Services per person and report year over all claims."""
    return qa.rows_per_person(_claims(spark, d))


def distinct_person_count(spark, d):
    """Exact distinct people per report year, people with a missing document part
    included."""
    return qa.distinct_person_count(_claims(spark, d))


def person_lookup(spark, d):
    """One document number's services under each document type, to spot-check a person."""
    return qa.person_lookup(_claims(spark, d), LOOKUP_NUMBER)


def duplicate_claim_rows(spark, d):
    """Service lines loaded more than once and the money they add to every sum."""
    return qa.duplicate_claim_rows(_claims(spark, d))


def claims_profile(spark, d):
    """Null and exact distinct-value counts for every column of the claims table."""
    return qa.claims_profile(_claims(spark, d))


def service_report_year_gap(spark, d):
    """Report year against service year, to see services reported in a later year."""
    return qa.service_report_year_gap(_claims(spark, d))


def rows_by_load_year(spark, d):
    """When each report year's services reached the warehouse (UTC load year), exposing
    late loads."""
    return qa.rows_by_load_year(_claims(spark, d))


def amount_anomalies_by_year(spark, d):
    """Missing, zero and negative billed amounts per report year."""
    return qa.amount_anomalies_by_year(_claims(spark, d))


def amount_outliers(spark, d):
    """Service lines billed more than ten times the median amount of their activity
    code."""
    return qa.amount_outliers(_claims(spark, d))


def persons_with_several_insurers(spark, d):
    """People billed through more than one insurer within a report year."""
    return qa.persons_with_several_insurers(_claims(spark, d))


def shared_id_numbers(spark, d):
    """Document numbers used with more than one document type: why a person needs both
    parts."""
    return qa.shared_id_numbers(_claims(spark, d))


def insurer_name_variants(spark, d):
    """Insurer codes written with more than one name, which split detailed summaries."""
    return qa.insurer_name_variants(_claims(spark, d))


def activity_label_conflicts(spark, d):
    """Activity codes carrying more than one name or rule in the claims table."""
    return qa.activity_label_conflicts(_claims(spark, d))


def activity_catalog(spark, d):
    """One reference row per activity code with its prevailing name, description, type
    and rule."""
    return qa.activity_catalog(_claims(spark, d))


def describe_claims(spark, d):
    """Column names and types of the claims table: the schema check run before each
    study."""
    return describe(_claims(spark, d))


def preview_claims(spark, d):
    """A handful of claims rows to eyeball the table's content."""
    return _claims(spark, d).limit(PREVIEW_ROWS)


# Models ------------------------------------------------------------------------

def rule_classifier(spark, d):
    """Service-group rules predicted for every procedure code from its billed names, to
    classify unruled procedures."""
    return ml.rule_classifier(_claims(spark, d))


def next_year_cost_model(spark, d):
    """Predicted 2022 eligible spend of each person eligible in 2021, learnt from
    earlier consecutive years."""
    return ml.next_year_cost_model(_claims(spark, d))


def activity_cost_clusters(spark, d):
    """Activity codes grouped into clusters of similar cost and use, to simplify rate
    tables."""
    return ml.activity_cost_clusters(_claims(spark, d))


# Tables and loads --------------------------------------------------------------

def ingest_claims(spark, d):
    """Delivered claims files loaded under the declared schema, refusing mismatching
    files; partitioned by report year."""
    loaded, _refused = catalog.ingest_files(spark, [f"{d}/claims.parquet"], output_path(spark, "ingest"))
    return loaded


def table_lifecycle(spark, d):
    """Store, replace with a new schema, empty, read, then drop a table; the
    result is the read of the emptied table."""
    name = f"lifecycle_{uuid.uuid4().hex[:10]}"
    claims = _claims(spark, d)
    catalog.replace_table(claims.where(F.col("report_year") == 2018), name)
    sample = smp.sample_one_record(claims, Study(years=(2018,), n=LIFECYCLE_N, seed=SEED))
    catalog.replace_table(sample, name)
    catalog.truncate_table(spark, name)
    read = spark.table(name)
    schema, rows = read.schema, read.collect()  # emptied: no rows to bring back
    catalog.drop_table(spark, name)
    for attempt in (lambda: spark.table(name).schema, lambda: catalog.drop_table(spark, name)):
        try:
            attempt()
        except AnalysisException:
            continue
        raise RuntimeError(f"table {name} is still reachable after DROP TABLE")
    return spark.createDataFrame(rows, schema)


# Members and premiums ----------------------------------------------------------

def _memberships(spark, d):
    return spark.read.parquet(f"{d}/memberships.parquet")


def premium_sufficiency(spark: SparkSession, d: str) -> DataFrame:
    """Service cost over premium income per year and insurer, and for all together."""
    return prem.premium_sufficiency(_claims(spark, d), _memberships(spark, d))


def claims_cover_check(spark: SparkSession, d: str) -> DataFrame:
    """Every service checked against its person's cover periods."""
    return prem.claims_cover_check(_claims(spark, d), _memberships(spark, d))


def risk_group_weights(spark: SparkSession, d: str) -> DataFrame:
    """Relative yearly cost of each age and sex group of members."""
    return prem.risk_group_weights(_claims(spark, d), _memberships(spark, d))


def premium_forecast(spark: SparkSession, d: str) -> DataFrame:
    """Next year's cost per member for every service group, along the study years' trend;
    together they are the premium needed."""
    return prem.premium_forecast(_claims(spark, d), _memberships(spark, d))


def risk_equalisation(spark: SparkSession, d: str) -> DataFrame:
    """Payments between insurers that even out the age and sex of their members."""
    return prem.risk_equalisation(_claims(spark, d), _memberships(spark, d))


def sampled_sufficiency(spark: SparkSession, d: str, study: Study | None = None) -> DataFrame:
    """The ratio of cost to premium estimated from n members per year, with its standard
    error, to judge whether the sample is large enough; stores the drawn members."""
    out = output_path(spark, "sampled_sufficiency")
    return jobs.run_sampled_sufficiency(spark, _claims(spark, d), _memberships(spark, d), out, study or _study())


def member_identities(spark: SparkSession, d: str) -> DataFrame:
    """Which recorded identities belong to one person: a changed document or a typing
    difference makes one member count as several."""
    return ppl.member_identities(_memberships(spark, d))


def care_episodes(spark: SparkSession, d: str) -> DataFrame:
    """Each person's services grouped into episodes of care, so that whole treatments can
    be priced."""
    return ppl.care_episodes(_claims(spark, d))


def publishable_summary(spark: SparkSession, d: str) -> DataFrame:
    """Eligible cost in which no figure rests on fewer than five people; small groups are
    merged, not dropped."""
    return ppl.publishable_summary(_claims(spark, d))


def ultimate_cost_projection(spark: SparkSession, d: str) -> DataFrame:
    """Each service year's final cost, with services still to arrive."""
    return prem.ultimate_cost_projection(_claims(spark, d))


def contributory_study(
    spark: SparkSession, d: str, run: str = "contributory-study", n: int = HISTORY_N, seed: str = SEED,
    years: tuple[int, ...] = STUDY_YEARS,
) -> DataFrame:
    """The study over every insurer of the contributory regime.  Its samples by year,
    summaries by year and stacked summary are stored under the run's name, and a rerun
    writes the same tables again."""
    study = Study(n=n, seed=seed, years=years, insurers=None)
    return jobs.run_sample_study(spark, _claims(spark, d), f"{checkpoint_root(spark)}/actuaria/runs/{run}", study)


def standardise_claims(spark: SparkSession, d: str) -> DataFrame:
    """Claims cleaned once for all studies: one copy each, uniform codes and names.
    Rows without a person or an amount are stored apart, with the reason."""
    return jobs.run_standardise(spark, _claims(spark, d), output_path(spark, "standardise_claims"))


# Streams -----------------------------------------------------------------------

def _arrivals(spark, d, name):
    """Where a table's files arrive, and which of them are its own: the table's
    folder and all its files, or the one file that it is."""
    path = f"{d}/{name}.parquet"
    if catalog.is_folder(spark, path):
        return path, None
    return d, f"{name}.parquet"


def _view(spark, purpose):
    return f"{purpose}_{re.sub(r'[^A-Za-z0-9]', '_', run_name(spark) or uuid.uuid4().hex[:10])}"


def _stream_aggregate(spark, d, transform, purpose):
    source, own = _arrivals(spark, d, "claims")
    out = output_path(spark, purpose)
    return stream.run_aggregate(
        spark, source, transform, f"{out}/table", f"{out}/checkpoint", file_glob=own, table=_view(spark, purpose)
    )


def streaming_population_summary(spark, d):
    """The population summary kept current while claims arrive as a stream."""
    return _stream_aggregate(spark, d, stream.population_summary_stream, "stream_population_summary")


def streaming_cohort_summary(spark, d):
    """The eligible-cohort summary kept current while claims arrive as a stream."""
    return _stream_aggregate(spark, d, stream.cohort_summary_stream, "stream_cohort_summary")


def _stream_figures(spark, d, figures, purpose):
    source, own = _arrivals(spark, d, "claims")
    out, table = output_path(spark, purpose), _view(spark, purpose)
    arriving = stream.read_stream(spark, source, file_glob=own)
    stream.run_to_end(parts.publish_figures(arriving, figures, f"{out}/table", f"{out}/checkpoint", table))
    return parts.show(spark, figures, f"{out}/table", table)


def streaming_person_spend(spark, d):
    """Running annual eligible spend per person as claims arrive."""
    return _stream_figures(spark, d, parts.person_spend(), "stream_person_spend")


def streaming_unclassified_audit(spark, d):
    """The unclassified-spend audit kept current as claims arrive."""
    return _stream_figures(spark, d, parts.unclassified_spend(), "stream_unclassified_audit")


def streaming_people_count(spark, d):
    """Estimated eligible people per study year as claims arrive, from sketches of each
    delivery; earlier claims are not read again."""
    return _stream_figures(spark, d, parts.people_count(), "stream_people_count")


def streaming_sample(spark: SparkSession, d: str, study: Study | None = None) -> DataFrame:
    """The flagship study's sample kept current as claims arrive: always equal to a fresh
    draw over all claims so far."""
    source, own = _arrivals(spark, d, "claims")
    out = output_path(spark, "stream_sample")
    arriving = stream.read_stream(spark, source, file_glob=own)
    stream.run_to_end(parts.publish_sample(arriving, study or _study(), f"{out}/table", f"{out}/checkpoint"))
    return parts.read_sample(spark, f"{out}/table")


def streaming_load_monitor(spark, d):
    """Daily arrivals by report year, with late deliveries counted."""
    return _stream_aggregate(spark, d, stream.load_monitor_stream, "stream_load_monitor")


def streaming_dedup_claims(spark, d):
    """Each service line passed on once, repeated loads dropped, as claims arrive."""
    out = output_path(spark, "stream_dedup")
    source, own = _arrivals(spark, d, "claims")
    return stream.run_append(spark, source, stream.dedup_stream, f"{out}/table", f"{out}/checkpoint", file_glob=own)


def streaming_classify_claims(spark, d):
    """Raw services classified as they arrive and appended to the classified table
    exactly once."""
    out = output_path(spark, "stream_classify")
    crosswalk = _crosswalk(spark, d)
    source, own = _arrivals(spark, d, "claims_raw")
    return stream.run_append(
        spark, source, lambda raw: stream.classify_stream(raw, crosswalk), f"{out}/table", f"{out}/checkpoint",
        schema=CLAIMS_RAW_SCHEMA, file_glob=own,
    )
