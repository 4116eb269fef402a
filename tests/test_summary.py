"""Summary semantics: frequency counts rules, spend keeps null, amounts are
conserved, unions remove repeats, the audit reads the rule column."""

import datetime
import decimal

from pyspark.sql import functions as F

from actuaria.operators.summary import (
    cohort_summary,
    detailed_summary,
    population_summary,
    unclassified_audit,
    union_distinct,
)
from actuaria.sources.tables import CLAIMS_SCHEMA, read_table

D = decimal.Decimal


# Made-up claims for the test; not real people or services.
def row(cid, amount, rule="NT1", name="Name"):
    return (cid, 2019, datetime.date(2019, 1, 2), "CC", "9", "EPS005", "Ins", "C", 5, "A1", name, "Desc",
            "PROCEDIMIENTO", rule, None if rule is None else "Rule", None if amount is None else D(amount),
            datetime.datetime(2019, 2, 1))


def test_null_rule_has_spend_but_no_frequency(spark):
    df = spark.createDataFrame([row("a", "3.00", rule=None), row("b", "4.00", rule=None)], CLAIMS_SCHEMA)
    r = detailed_summary(df).collect()[0]
    assert r["total_amount"] == D("7.00") and r["frequency"] == 0
    assert r["year_start"] == datetime.date(2019, 1, 1)


def test_null_amounts_give_null_total(spark):
    df = spark.createDataFrame([row("a", None), row("b", None)], CLAIMS_SCHEMA)
    r = detailed_summary(df).collect()[0]
    assert r["total_amount"] is None and r["frequency"] == 2


def test_union_removes_repeats_with_nulls(spark):
    df = spark.createDataFrame([row("a", None, rule=None)], CLAIMS_SCHEMA)
    assert union_distinct(df, df).count() == 1


def test_audit_reads_rule_not_name(spark):
    df = spark.createDataFrame([row("a", "1.00", rule=None), row("b", "2.00", name=None)], CLAIMS_SCHEMA)
    got = unclassified_audit(df).collect()
    assert len(got) == 1 and got[0]["total_amount"] == D("1.00")


def test_population_summary_conserves_amount(spark, sf001):
    claims = read_table(spark, sf001, "claims")
    s = population_summary(claims).agg(F.sum("total_amount"), F.sum("frequency")).collect()[0]
    c = claims.agg(F.sum("amount"), F.count("rule_code")).collect()[0]
    assert s[0] == c[0] and s[1] == c[1]


def test_cohort_filter_reaches_the_scan(spark, sf001):
    plan = cohort_summary(read_table(spark, sf001, "claims"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(regime)" in plan or "EqualTo(regime,C)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
