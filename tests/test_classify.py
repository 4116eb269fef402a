"""Crosswalk classification: fan-out, repeated codes within a row, null
codes, defaulted labels, and the equi-join plan."""

import datetime
import decimal

from pyspark.sql import functions as F

from actuaria.operators.classify import classify_any_version, classify_one_version
from actuaria.sources.tables import CLAIMS_RAW_SCHEMA, CROSSWALK_SCHEMA
from actuaria.study import DEFAULT_LABEL


# Made-up raw services and crosswalk rows for the test.
def raw(spark, codes, amount="10.00"):
    rows = [(f"c{i}", 2020, datetime.date(2020, 5, 1), "CC", "1", "EPS002", "C", 2, code, decimal.Decimal(amount),
             datetime.datetime(2020, 6, 1)) for i, code in enumerate(codes)]
    return spark.createDataFrame(rows, CLAIMS_RAW_SCHEMA)


def xwalk(spark, rows):
    return spark.createDataFrame(rows, CROSSWALK_SCHEMA)


def test_same_code_in_every_version_matches_once(spark):
    out = classify_any_version(raw(spark, ["x"]), xwalk(spark, [("K1", "x", "x", "x", "x", "NT1", "Rule")]))
    assert out.count() == 1


def test_split_and_repeated_rows_fan_out(spark):
    cw = xwalk(spark, [("K1", "x", None, None, None, "NT1", "R"), ("K2", None, "x", None, None, "NT2", "R"),
                       ("K2", None, "x", None, None, "NT2", "R")])
    out = classify_any_version(raw(spark, ["x"]), cw)
    assert out.count() == 3
    assert out.agg({"amount": "sum"}).collect()[0][0] == decimal.Decimal("30.00")


def test_null_code_and_unlabelled_match(spark):
    cw = xwalk(spark, [("K1", None, "y", None, None, None, None)])
    out = {r["activity_code"]: r for r in classify_any_version(raw(spark, [None, "y"]), cw).collect()}
    assert out[None]["canonical_code"] is None and out[None]["rule_code"] == DEFAULT_LABEL
    assert out["y"]["canonical_code"] == "K1" and out["y"]["rule_name"] == DEFAULT_LABEL


def test_retired_code(spark):
    cw = xwalk(spark, [("K1", "old", None, None, None, "NT1", "R")])
    assert classify_any_version(raw(spark, ["old"]), cw).collect()[0]["canonical_code"] == "K1"
    r = raw(spark, ["old"]).withColumn("report_year", F.lit(2022))
    assert classify_one_version(r, cw, 2022, "code_202202").collect()[0]["canonical_code"] is None


def test_exact_text_match(spark):
    cw = xwalk(spark, [("K1", None, "z1", None, None, "NT1", "R")])
    out = classify_any_version(raw(spark, [" z1", "Z1", "z1"]), cw).collect()
    assert sorted(r["activity_code"] for r in out if r["canonical_code"]) == ["z1"]


def test_plan_is_an_equi_join(spark, sf001):
    from actuaria.sources.tables import read_table

    df = classify_any_version(read_table(spark, sf001, "claims_raw"), read_table(spark, sf001, "crosswalk"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_unmatched_codes_count_stray_spaces_and_nulls(spark):
    from actuaria.operators.classify import unmatched_activity_codes

    cw = xwalk(spark, [("K1", "z1", None, None, None, "NT1", "R")])
    out = {r["activity_code"]: r["row_count"] for r in unmatched_activity_codes(raw(spark, ["z1", " z1", None, None]), cw).collect()}
    assert out == {" z1": 1, None: 2}


def test_split_codes_ignore_repeated_rows(spark):
    from actuaria.operators.classify import crosswalk_split_codes

    cw = xwalk(spark, [("K1", "x", "x", None, None, "NT1", "R"), ("K1", "x", "x", None, None, "NT1", "R"),
                       ("K2", "x", None, None, None, "NT2", "R"), ("K3", "y", None, None, None, "NT3", "R")])
    out = crosswalk_split_codes(cw).collect()
    assert [(r["code"], r["canonical_count"], r["canonical_codes"]) for r in out] == [("x", 2, ["K1", "K2"])]


def test_version_changes_add_up(spark):
    from actuaria.operators.classify import crosswalk_version_changes

    rows = [("K1", None, "a", "a", "b", None, None), ("K2", "c", None, None, None, None, None),
            ("K3", "d", "d", "e", "e", None, None), ("K3", "d", "d", "e", "e", None, None)]
    out = {r["from_version"]: r for r in crosswalk_version_changes(xwalk(spark, rows)).collect()}
    first = out["code_201802"]
    assert (first["added"], first["removed"], first["changed"], first["kept"]) == (1, 1, 0, 1)
    distinct_rows = 3
    for r in out.values():
        assert r["added"] + r["removed"] + r["changed"] + r["kept"] <= distinct_rows


def test_stale_codes_by_service_year(spark):
    from pyspark.sql import functions as F

    from actuaria.operators.classify import stale_version_codes

    cw = xwalk(spark, [("K1", "old", "new", "new", "new", "NT1", "R")])
    r = raw(spark, ["old", "new", "none"]).withColumn("service_date", F.lit(datetime.date(2021, 3, 1)))
    out = stale_version_codes(r, cw).collect()
    assert [(o["service_year"], o["stale_rows"], o["all_rows"]) for o in out] == [(2021, 1, 3)]
