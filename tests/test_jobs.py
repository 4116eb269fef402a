"""Jobs store their tables per year, and a rerun rewrites identical tables."""

import os
import tempfile

from actuaria.plans import jobs
from actuaria.sources.tables import read_table
from actuaria.study import Study
from tests.conftest import bag


def _rows(df):
    return bag(tuple(r) for r in df.collect())


def test_sample_study_tables_and_rerun(spark, sf001):
    claims = read_table(spark, sf001, "claims")
    out = tempfile.mkdtemp(prefix="study-")
    study = Study(n=60, seed="5")
    first = _rows(jobs.run_sample_study(spark, claims, out, study))
    sample1 = _rows(spark.read.parquet(f"{out}/sample"))
    years = sorted(d for d in os.listdir(f"{out}/sample") if d.startswith("report_year="))
    assert years == [f"report_year={y}" for y in range(2018, 2023)]
    assert len([d for d in os.listdir(f"{out}/summary_by_year") if d.startswith("year_start=")]) == 5
    again = _rows(jobs.run_sample_study(spark, claims, out, study))
    assert first == again and sample1 == _rows(spark.read.parquet(f"{out}/sample"))
    # One year's table reads on its own.
    assert spark.read.parquet(f"{out}/sample/report_year=2019").count() == 60


def test_sample_study_by_size_tables(spark, sf001):
    claims = read_table(spark, sf001, "claims")
    out = tempfile.mkdtemp(prefix="sizes-")
    df = jobs.run_sample_study_by_size(spark, claims, out, Study(seed="5"), [20, 40])
    assert sorted(r[0] for r in df.select("sample_size").distinct().collect()) == [20, 40]
    assert sorted(os.listdir(f"{out}/summary"))[-2:] == ["sample_size=20", "sample_size=40"]
    people = spark.read.parquet(f"{out}/sample").groupBy("sample_size", "report_year").count().collect()
    assert {(r["sample_size"], r["count"]) for r in people} == {(20, 20), (40, 40)}


def test_classified_study_and_extract(spark, sf001):
    raw, cw = read_table(spark, sf001, "claims_raw"), read_table(spark, sf001, "crosswalk")
    out = tempfile.mkdtemp(prefix="classified-")
    s1 = _rows(jobs.run_classified_study(spark, raw, cw, out, Study(n=30, seed="5")))
    assert os.path.isdir(f"{out}/classified") and os.path.isdir(f"{out}/full_history/report_year=2020")
    assert s1 == _rows(jobs.run_classified_study(spark, raw, cw, out, Study(n=30, seed="5")))
    ext = jobs.run_cohort_extract(spark, read_table(spark, sf001, "claims"), out)
    assert ext.where("regime <> 'C'").count() == 0
    assert sorted(d for d in os.listdir(f"{out}/cohort") if d.startswith("report_year="))[0] == "report_year=2018"


def test_unclassified_audit_reads_before_drop(spark, sf001):
    rows, count = jobs.run_unclassified_audit(spark, read_table(spark, sf001, "claims"), "audit_check")
    assert rows.count() == count > 0
    assert not spark.catalog.tableExists("audit_check")
