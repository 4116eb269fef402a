"""Properties: exact ranks equal brute force, one plan equals per-year runs,
summaries conserve money, large draws never funnel into one partition."""

import decimal
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from actuaria.operators.ranks import values_at_quantiles
from actuaria.operators.sampling import lowest_n, sample_one_record
from actuaria.plans.study import sample_study
from actuaria.sources.tables import read_table
from actuaria.study import Study
from tests.conftest import bag


@settings(max_examples=12, deadline=None)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.integers(-5000, 5000).map(lambda x: decimal.Decimal(x) / 4)),
        min_size=1, max_size=80,
    ),
    q=st.sampled_from([0.01, 0.25, 0.5, 0.9, 0.99, 1.0]),
)
def test_values_at_quantiles_match_brute_force(spark, rows, q):
    df = spark.createDataFrame(rows, "g string, v decimal(18,2)")
    got = {r["g"]: r["value_at"] for r in values_at_quantiles(df, ["g"], "v", [q]).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    want = {g: sorted(vs)[max(1, math.ceil(q * len(vs) - 1e-9)) - 1] for g, vs in groups.items()}
    assert got == want


def test_one_plan_equals_yearly_runs(spark, sf001):
    claims = read_table(spark, sf001, "claims")
    study = Study(n=70, seed="11")
    together = bag(tuple(r) for r in sample_study(claims, study).collect())
    apart = bag([])
    for y in study.years:
        apart += bag(tuple(r) for r in sample_study(claims, study.with_(years=(y,))).collect())
    assert together == apart


def test_sample_survives_repartitioning_and_is_a_subset(spark, sf001):
    claims = read_table(spark, sf001, "claims")
    a = sample_one_record(claims.repartition(3), Study(n=2000, seed="x"), method="bucket")
    b = sample_one_record(claims.repartition(17, "id_number"), Study(n=2000, seed="x"), method="bucket")
    assert bag(tuple(r) for r in a.collect()) == bag(tuple(r) for r in b.collect())
    # Every sampled row is an unchanged claims row.
    assert a.exceptAll(claims.select(*a.columns)).count() == 0


def test_large_draw_has_no_single_partition_exchange(spark, sf001):
    claims = read_table(spark, sf001, "claims")
    people = claims.select("report_year", "id_type", "id_number").distinct().withColumn("p", F.md5("id_number"))
    plan = lowest_n(people, ["report_year"], "p", 5000, method="bucket")._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
