"""Streams that add up parts: equal to the batch result, and no more written than touched."""

import os
import tempfile

import pytest

from actuaria.operators.sampling import sample_one_record
from actuaria.operators.summary import annual_spend_per_person, unclassified_audit
from actuaria.sources.notes import latest_note, write_note
from actuaria.sources.tables import read_table
from actuaria.streaming import jobs as stream
from actuaria.streaming import parts
from actuaria.study import Study
from tests.conftest import bag


def rows(df):
    return bag(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def deliveries(spark, sf001):
    """Ten deliveries, the last two of one person's claims and of claims sent before."""
    claims, folder = read_table(spark, sf001, "claims"), tempfile.mkdtemp(prefix="deliveries-")
    few = claims.where("id_type = 'AS' and record_type = 2")
    for k, part in enumerate([*claims.randomSplit([1.0] * 8, seed=3), few, few.limit(3)]):
        part.coalesce(1).write.parquet(f"{folder}/part{k}")
    return folder


def arriving(spark, folder, first=0, last=9):
    return stream.read_stream(spark, f"{folder}/part[{first}-{last}]", max_files_per_trigger=1)


@pytest.mark.parametrize("figures,batch", [(parts.person_spend(), annual_spend_per_person), (parts.unclassified_spend(), unclassified_audit)])
def test_parts_add_up(spark, deliveries, figures, batch):
    out = tempfile.mkdtemp(prefix="parts-")
    table = os.path.basename(out).replace("-", "_")
    for last in (5, 9):  # stopped and started again
        stream.run_to_end(parts.publish_figures(arriving(spark, deliveries, 0, last), figures, f"{out}/t", f"{out}/c", table, keep_seconds=0))
    everything = spark.read.parquet(f"{deliveries}/part*")
    assert rows(spark.table(table)) == rows(batch(everything)) and spark.table(table).columns == batch(everything).columns
    note = latest_note(spark, f"{out}/t/notes")
    assert [size for size, _ in note["parts"]] == [8, 1, 1]
    # The last delivery holds one person's claims, and so does what it wrote.
    assert spark.read.parquet(note["parts"][-1][1]).select("id_type", "id_number").distinct().count() <= 2


def test_a_batch_counts_once(spark, deliveries):
    """Progress is lost after a batch was noted: it comes again and changes nothing."""
    out, figures = tempfile.mkdtemp(prefix="parts-"), parts.person_spend()
    for k in (1, 2):
        stream.run_to_end(parts.publish_figures(arriving(spark, deliveries, 0, 0), figures, f"{out}/t", f"{out}/c{k}", "again"))
    assert rows(spark.table("again")) == rows(annual_spend_per_person(spark.read.parquet(f"{deliveries}/part0")))


def test_unfinished_notes_are_passed_over(spark):
    folder = tempfile.mkdtemp(prefix="notes-")
    assert latest_note(spark, f"{folder}/none") is None
    write_note(spark, f"{folder}/1.json", {"batch": 1})
    with open(f"{folder}/2.json", "w") as f:
        f.write('{"batch": 2, "par')
    assert latest_note(spark, folder) == {"batch": 1}


@pytest.mark.parametrize("n", [40, 2000])
def test_sample_of_arriving_claims(spark, deliveries, n):
    out, study = tempfile.mkdtemp(prefix="sample-"), Study(n=n, seed="3")
    for last in (3, 9):
        stream.run_to_end(parts.publish_sample(arriving(spark, deliveries, 0, last), study, f"{out}/t", f"{out}/c", keep_seconds=0))
        so_far = spark.read.parquet(f"{deliveries}/part[0-{last}]")
        assert rows(parts.read_sample(spark, f"{out}/t")) == rows(sample_one_record(so_far, study))


def test_people_are_counted_within_two_percent(spark, deliveries):
    out = tempfile.mkdtemp(prefix="people-")
    stream.run_to_end(parts.publish_figures(arriving(spark, deliveries), parts.people_count(), f"{out}/t", f"{out}/c", "people_so_far"))
    exact = annual_spend_per_person(spark.read.parquet(f"{deliveries}/part*")).groupBy("report_year").count()
    found = {r.report_year: r.people for r in spark.table("people_so_far").collect()}
    assert len(found) == 5 and all(abs(found[r["report_year"]] - r["count"]) <= 0.02 * r["count"] for r in exact.collect())
