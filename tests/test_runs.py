"""A named run goes on where it stopped, or writes the same tables again."""

import os
import tempfile

import pytest

from actuaria import reports
from actuaria.__main__ import main
from actuaria.operators.summary import annual_spend_per_person
from actuaria.session import RUN, checkpoint_root, output_path
from actuaria.sources.tables import read_table
from actuaria.study import Study
from tests.conftest import bag


def rows(df):
    return bag(tuple(r) for r in df.collect())


@pytest.fixture
def run(spark):
    name = os.path.basename(tempfile.mkdtemp(prefix="run-"))
    spark.conf.set(RUN, name)
    yield name
    spark.conf.unset(RUN)


def test_study_writes_the_same_tables_again(spark, sf001, run):
    study = Study(n=50, seed="5")
    first = rows(reports.sample_study(spark, sf001, study))
    sample = output_path(spark, "sample_study") + "/sample"
    assert run in sample
    drawn = rows(spark.read.parquet(sample))
    assert rows(reports.sample_study(spark, sf001, study)) == first
    assert rows(spark.read.parquet(sample)) == drawn and sum(drawn.values()) == 250


def test_stream_goes_on_without_losing_or_repeating_rows(spark, sf001, run):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    claims = read_table(spark, sf001, "claims")
    early, late = claims.where("report_year < 2020"), claims.where("report_year >= 2020")
    early.repartition(2).write.parquet(f"{folder}/claims.parquet")
    assert rows(reports.streaming_person_spend(spark, folder)) == rows(annual_spend_per_person(early))
    late.repartition(2).write.mode("append").parquet(f"{folder}/claims.parquet")
    whole = rows(annual_spend_per_person(claims))
    assert rows(reports.streaming_person_spend(spark, folder)) == whole
    assert rows(reports.streaming_person_spend(spark, folder)) == whole  # nothing new has arrived


def test_command_line_names_the_run_and_changes_the_study(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-")
    name = os.path.basename(out)
    args = ["--tables", sf001, "--out", f"{out}/result", "--n", "7", "--years", "2021", "--insurers", "all"]
    assert main(["sample_one_record", "--run", name, *args]) == 0
    stored = spark.read.parquet(f"{checkpoint_root(spark)}/actuaria/runs/{name}/sample_one_record")
    assert stored.count() == 7 and {r[0] for r in stored.select("report_year").distinct().collect()} == {2021}
    assert main(["row_count", *args]) == 2
