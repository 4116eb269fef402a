"""Cleaning of claims, on hand-made rows and on whole tables."""

import os
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from actuaria.operators.cleaning import check_claims, single_copies, unify_names
from actuaria.plans.jobs import run_standardise
from actuaria.session import scratch_path
from actuaria.sources.tables import CLAIMS_SCHEMA, read_table


def claim(claim_id, **changes):
    row = dict(
        claim_id=claim_id, report_year=2020, service_date=date(2020, 5, 1), id_type="CC", id_number="1", insurer_code="EPS002",
        insurer_name="Salud", regime="C", record_type=2, activity_code="A1", activity_name="Consulta", activity_desc=" as it is ",
        activity_type="PROCEDIMIENTO", rule_code="NT1", rule_name="Consultas", amount=Decimal("10.00"), loaded_at=datetime(2021, 1, 1),
    )
    return tuple((row | changes)[f.name] for f in CLAIMS_SCHEMA.fields)


def test_codes_names_and_reasons(spark):
    rows = [
        claim("a"), claim("a"),
        claim("b", insurer_code="\u00a0eps002\t", insurer_name="Salud \n"),
        claim("c", insurer_name="SALUD"),
        claim("d", insurer_code=" ", insurer_name=" Other "),
        claim("e", activity_name="B"), claim("f", activity_code="A2", activity_name="b"), claim("g", activity_code="A2", activity_name="B"),
        claim("h", id_number=" ", amount=None),
        claim("i", rule_code="NT2", rule_name=""),
    ]
    checked = check_claims(spark.createDataFrame(rows, CLAIMS_SCHEMA))
    assert {r.claim_id: r.reason for r in checked.where("reason is not null").collect()} == {"h": "no id_number, no amount"}
    clean = {r.claim_id: r for r in unify_names(checked.where("reason is null").drop("reason")).collect()}
    assert sorted(clean) == list("abcdefgi")
    assert clean["b"].insurer_code == "EPS002" and clean["c"].insurer_name == "Salud"
    assert (clean["d"].insurer_code, clean["d"].insurer_name) == (None, "Other")
    assert clean["e"].activity_name == "Consulta" and clean["f"].activity_name == "B"
    assert clean["i"].rule_name is None and clean["a"].activity_desc == " as it is "


def test_copies_are_gathered_without_sorting_what_a_task_reads(spark):
    plan = single_copies(spark.createDataFrame([claim("a"), claim("a")], CLAIMS_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    reading = plan.split("Exchange")[1]
    assert "Sort" not in reading and "Aggregate" not in reading


def test_rows_are_kept_or_set_aside_and_cleaning_again_changes_nothing(spark):
    claims = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "claims")
    out = scratch_path(spark, "clean-test")
    clean = run_standardise(spark, claims, out)
    aside = spark.read.parquet(f"{out}/quarantine")
    assert clean.count() + aside.count() == claims.select("claim_id").distinct().count()
    again = run_standardise(spark, clean, scratch_path(spark, "clean-again"))
    assert clean.exceptAll(again).isEmpty() and again.exceptAll(clean).isEmpty()
    names = clean.where("insurer_code is not null").groupBy("insurer_code").agg(F.countDistinct("insurer_name").alias("n"))
    assert names.where("n > 1").isEmpty()
