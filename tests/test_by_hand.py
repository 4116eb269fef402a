"""Reports over six claims made up for the test, with every expected figure written out."""

import datetime
import tempfile
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from actuaria import reports
from actuaria.operators import quality
from actuaria.sources.tables import CLAIMS_RAW_SCHEMA, CLAIMS_SCHEMA, CROSSWALK_SCHEMA
from actuaria.study import DEFAULT_LABEL
from tests.conftest import bag

DAY = datetime.date

BASE = {
    "report_year": 2020, "service_date": DAY(2020, 5, 10), "id_type": "CC", "id_number": "1", "insurer_code": "EPS002",
    "insurer_name": "A", "regime": "C", "record_type": 2, "activity_code": "10", "activity_name": "visit", "activity_desc": "care",
    "activity_type": "PROCEDIMIENTO", "rule_code": "NT1", "rule_name": "visits", "loaded_at": datetime.datetime(2020, 6, 1, tzinfo=datetime.UTC),
}
LATE = {"report_year": 2021, "loaded_at": datetime.datetime(2021, 2, 1, tzinfo=datetime.UTC)}
CLAIMS = [
    {"amount": 100},
    {"amount": 50, "id_number": "2", "activity_code": "20", "activity_name": "drug", "activity_type": "MEDICAMENTO", "rule_code": None, "rule_name": None},
    {"amount": 30, "insurer_code": "EPS005", "insurer_name": "B"},
    {"amount": 40, "service_date": DAY(2020, 12, 31), **LATE},
    {"amount": None, "service_date": None, "id_type": "TI", "id_number": "3", **LATE},
    {"amount": 500, "id_number": "9", "regime": "S", "activity_name": "Visit", "rule_code": "NT2"},  # not of the studied regime
]


@pytest.fixture(scope="module")
def folder(spark):
    out = tempfile.mkdtemp(prefix="by-hand-")
    rows = [BASE | {"claim_id": str(k)} | c | {"amount": c["amount"] and Decimal(c["amount"])} for k, c in enumerate(CLAIMS)]
    spark.createDataFrame([tuple(r[c] for c in CLAIMS_SCHEMA.names) for r in rows], CLAIMS_SCHEMA).write.parquet(f"{out}/claims.parquet")
    return out


def kept(seed):
    """The amount of person 1's claim with the lowest priority: claims 0 and 2 compete."""
    return min((("0", 100), ("2", 30)), key=lambda c: md5(f"{seed}/row/1:{c[0]}".encode()).hexdigest())[1]


FIRST, BY_SIZE = kept("42") + 50, kept("42-500000") + 50
EXPECTED = {
    "rows_by_service_year": [(2020, 5), (None, 1)],
    "spend_by_insurer": [("A", 190), ("B", 30)],
    "frequency_by_insurer": [("EPS002", 3), ("EPS005", 1)],
    "insurer_figures": [("insurer_name", "A", 190, 3), ("insurer_name", "B", 30, 1), ("insurer_code", "EPS002", 190, 3), ("insurer_code", "EPS005", 30, 1)],
    "per_capita_cost_by_rule": [(2020, "NT1", 130, 1, 2, 65), (2020, None, 50, 1, 2, 25), (2021, "NT1", 40, 2, 2, 20)],
    # An average cost counts only services with an amount.
    "rule_frequency_and_severity": [(2020, "NT1", 2, 130, 65, 1000), (2021, "NT1", 2, 40, 40, 1000)],
    "eligible_population_by_year": [(2020, "EPS002", 2, 2, 150), (2020, "EPS005", 1, 1, 30), (2021, "EPS002", 2, 2, 40)],
    "monthly_service_trend": [(DAY(2020, 5, 1), "NT1", 2, 130), (DAY(2020, 5, 1), None, 1, 50), (DAY(2020, 12, 1), "NT1", 1, 40)],
    "classification_coverage": [
        (2020, "MEDICAMENTO", 1, 0, 50, None, 0), (2020, "PROCEDIMIENTO", 2, 2, 130, 130, 1), (2021, "PROCEDIMIENTO", 2, 2, 40, 40, 1)],
    "late_reported_cost": [(2020, "NT1", 3, 170, 1, 40), (2020, None, 1, 50, 0, None)],
    "service_report_year_gap": [(2020, 2020, 0, 4, 680), (2021, 2020, 1, 1, 40), (2021, None, None, 1, None)],
    "rows_by_load_year": [(2020, 2020, 4, 680), (2021, 2021, 2, 40)],
    "amount_anomalies_by_year": [(2020, 4, 0, 0, 0, None, 680), (2021, 2, 1, 0, 0, None, 40)],
    "activity_label_conflicts": [("10", 2, 2, 0)],
    "one_record_bias": [(2020, 2, FIRST, 180, 3, 180 / FIRST), (2021, 2, 40, 40, 2, 1)],
    "sample_vs_population": [(2020, 2, 180, 2, FIRST, FIRST, FIRST / 180 - 1), (2021, 2, 40, 2, 40, 40, 0)],
    "adequate_sample_size": [(2020, 2, 90, 90, 0), (2021, 2, 20, 20, 0)],
}


def same(found, expected):
    return bag(tuple(float(x) if isinstance(x, (int, Decimal)) else x for x in r) for r in found) == bag(
        tuple(float(x) if isinstance(x, int) else x for x in r) for r in expected)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, folder, name):
    assert same(getattr(reports, name)(spark, folder).collect(), EXPECTED[name])


def test_person_lookup(spark, folder):
    claims = spark.read.parquet(f"{folder}/claims.parquet")
    assert same(quality.person_lookup(claims, "1").collect(), [("CC", "1", 3)])


def test_sample_sizes(spark, folder):
    first = lambda df: df.where("sample_size = 500000").drop("sample_size").collect()
    assert same(first(reports.sample_size_error(spark, folder)), [
        (2020, 2, 180, 2, BY_SIZE, BY_SIZE, BY_SIZE / 180 - 1), (2021, 2, 40, 2, 40, 40, 0)])
    known = (BY_SIZE - 50) / BY_SIZE
    assert same(first(reports.rule_mix_error(spark, folder)), [
        (2020, "NT1", 130 / 180, known, known - 130 / 180), (2020, None, 50 / 180, 1 - known, 130 / 180 - known), (2021, "NT1", 1, 1, 0)])


def test_each_insurer_has_a_sample_of_its_own(spark, folder):
    found = reports.sample_per_insurer(spark, folder).select("report_year", "id_number", "insurer_code", "amount")
    assert same(found.collect(), [(2020, "1", "EPS002", 100), (2020, "1", "EPS005", 30), (2020, "2", "EPS002", 50), (2021, "1", "EPS002", 40), (2021, "3", "EPS002", None)])


def test_outliers(spark):
    usual = [BASE | {"claim_id": f"u{k}", "amount": Decimal(10 + k)} for k in range(20)]
    rows = [*usual, BASE | {"claim_id": "x", "amount": Decimal(201)}, BASE | {"claim_id": "y", "activity_code": "20", "amount": Decimal(200)}]
    table = spark.createDataFrame([tuple(r.get(c) for c in CLAIMS_SCHEMA.names) for r in rows], CLAIMS_SCHEMA)
    assert same(quality.amount_outliers(table).collect(), [("x", "10", 201, 20, 10.05)])


def test_canonical_summaries(spark, folder):
    """A code listed in two rows of the crosswalk counts twice; one in none keeps the default label."""
    raw = [("a", DAY(2021, 3, 1), "1", "v18", 10), ("b", DAY(2021, 4, 1), "2", "none", 5), ("c", DAY(2021, 5, 1), "3", "v22", 1)]
    rows = [(k, 2021, day, "CC", person, "EPS002", "C", 2, code, Decimal(amount), datetime.datetime(2021, 6, 1)) for k, day, person, code, amount in raw]
    spark.createDataFrame(rows, CLAIMS_RAW_SCHEMA).write.parquet(f"{folder}/claims_raw.parquet")
    listed = [("X", "v18", None, None, "v22", "NT1", "one"), ("Y", "v18", None, None, None, "NT2", None)]
    spark.createDataFrame(listed, CROSSWALK_SCHEMA).write.parquet(f"{folder}/crosswalk.parquet")
    year, other = DAY(2021, 1, 1), DEFAULT_LABEL
    assert same(reports.canonical_population_summary(spark, folder).collect(), [
        (year, "EPS002", "C", "NT1", "X", "one", 11, 2), (year, "EPS002", "C", "NT2", "Y", other, 10, 1), (year, "EPS002", "C", other, None, other, 5, 1)])
    # One service each: person 1 keeps one of the two procedures of the same code.
    one = reports.classified_one_record_study(spark, folder).agg(F.sum("frequency"), F.sum("total_amount")).first()
    assert tuple(one) == (3, 16)
