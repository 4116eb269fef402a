"""Stored studies: finished steps are kept, others replaced as a whole; and how tables lie on disk."""

import os
import tempfile

import pytest

from actuaria import reports
from actuaria.operators.summary import annual_spend_per_person
from actuaria.plans import jobs
from actuaria.plans.study import sample_study
from actuaria.session import checkpoint_root
from actuaria.sources.notes import write_note
from actuaria.sources.tables import read_table
from actuaria.study import PERSON, Study
from tests.conftest import bag


def rows(df):
    return bag(tuple(r) for r in df.collect())


def written(folder):
    """When each file below a folder was written."""
    return {f"{at}/{f}": os.stat(f"{at}/{f}").st_mtime_ns for at, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


@pytest.fixture
def claims(spark, sf001):
    """Claims in a folder of their own, to which more can be added."""
    folder = tempfile.mkdtemp(prefix="claims-") + "/claims.parquet"
    read_table(spark, sf001, "claims").coalesce(2).write.parquet(folder)
    return lambda: spark.read.parquet(folder), folder


def test_finished_steps_are_kept(spark, claims):
    read, folder = claims
    out, study = tempfile.mkdtemp(prefix="study-"), Study(n=30, seed="1")
    first, files = rows(jobs.run_sample_study(spark, read(), out, study)), written(out)
    assert rows(jobs.run_sample_study(spark, read(), out, study)) == first and written(out) == files
    # A run that stopped after its sample goes on from there.
    write_note(spark, f"{out}/record/summary.json", {})
    assert rows(jobs.run_sample_study(spark, read(), out, study)) == first
    assert {f for f, t in written(out).items() if files.get(f) != t} == set(written(f"{out}/summary"))
    # New claims make another study.
    read().where("report_year = 2018").selectExpr("*").limit(500).write.mode("append").parquet(folder)
    more = study.with_(n=10**6)
    jobs.run_sample_study(spark, read(), out, more)
    read().where("report_year = 2019").limit(500).write.mode("append").parquet(folder)
    assert rows(jobs.run_sample_study(spark, read(), out, more)) == rows(sample_study(read(), more))
    # So do the same files behind another filter.
    some = read().where("regime = 'C' and amount > 1000")
    assert rows(jobs.run_sample_study(spark, some, out, more)) == rows(sample_study(some, more))


def test_no_year_or_size_of_an_earlier_study_stays(spark, sf001, claims):
    run = os.path.basename(tempfile.mkdtemp(prefix="run-"))
    years = lambda df: {r[0].year for r in df.select("year_start").distinct().collect()}
    assert years(reports.contributory_study(spark, sf001, run, 20)) == {2018, 2019, 2020, 2021, 2022}
    assert years(reports.contributory_study(spark, sf001, run, 20, years=(2021,))) == {2021}
    stored = spark.read.parquet(f"{checkpoint_root(spark)}/actuaria/runs/{run}/sample")
    assert {r[0] for r in stored.select("report_year").distinct().collect()} == {2021}
    out = tempfile.mkdtemp(prefix="sizes-")
    for sizes in ([10, 20], [20]):
        found = jobs.run_sample_study_by_size(spark, claims[0](), out, Study(seed="5"), sizes)
        assert [r[0] for r in found.select("sample_size").distinct().orderBy("sample_size").collect()] == sizes


def test_contributory_study_takes_every_insurer(spark, sf001):
    run = os.path.basename(tempfile.mkdtemp(prefix="run-"))
    found = reports.contributory_study(spark, sf001, run, n=10**6, years=(2020,))
    own = read_table(spark, sf001, "claims").where("report_year = 2020 and record_type in (2, 5) and regime = 'C'")
    people = spark.read.parquet(f"{checkpoint_root(spark)}/actuaria/runs/{run}/sample").select(*PERSON)
    assert people.count() == people.distinct().count() == own.select(*PERSON).distinct().count()
    assert found.where("insurer_code not like 'EPS0%' or insurer_code > 'EPS018'").count() > 0


def test_runs_that_share_years_stack_without_repeats(spark, claims):
    table, out, study = claims[0](), tempfile.mkdtemp(prefix="union-"), Study(n=40, seed="2")
    jobs.run_study_union(spark, table, out, study, [(2022,), (2018, 2019)])  # 2022 is stored, but takes no part below
    files = written(f"{out}/years-2018-2019")
    stacked = jobs.run_study_union(spark, table, out, study, [(2019, 2020), (2019, 2018), (2018, 2019)])
    assert rows(stacked) == rows(sample_study(table, study.with_(years=(2018, 2019, 2020))))
    assert written(f"{out}/years-2018-2019") == files


def test_years_lie_in_order(spark, sf001, claims):
    out = tempfile.mkdtemp(prefix="sorted-")
    found = [r.report_year for r in jobs.run_sorted_spend(spark, claims[0](), out).collect()]
    assert found == sorted(found) and len(set(found)) > 3
    stored = [y for f in sorted(written(out)) for y in [r[0] for r in spark.read.parquet(f).select("report_year").collect()]]
    assert stored == found
    assert rows(spark.read.parquet(f"{out}/by_year")) == rows(reports.person_activity_spend(spark, sf001))


def test_grouping_the_extract_by_person_needs_no_shuffle(spark, claims):
    table, out = claims[0](), tempfile.mkdtemp(prefix="extract-")
    extract = jobs.run_cohort_extract(spark, table, out)
    spend = annual_spend_per_person(extract)
    plan = spend._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and rows(spend) == rows(annual_spend_per_person(table))
    assert rows(jobs.run_cohort_extract(spark, table, out, Study(years=(2020,)))) == rows(extract.where("report_year = 2020"))
