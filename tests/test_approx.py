"""Approximate queries stay within their stated error of brute-force answers."""

import math

from pyspark.sql import functions as F

from actuaria.functions.cohort import eligible
from actuaria.operators import metrics
from actuaria.sources.tables import read_table
from actuaria.study import Study


def test_approx_distinct_people_within_5_percent(spark, sf001):
    claims = read_table(spark, sf001, "claims")
    approx = {(r[0], r[1]): r[2] for r in metrics.approx_distinct_people(claims).collect()}
    exact = eligible(claims, Study()).select("report_year", "insurer_code", "id_type", "id_number").distinct() \
        .groupBy("report_year", "insurer_code").count().collect()
    assert len(exact) == len(approx)
    for y, c, n in exact:
        assert abs(approx[(y, c)] - n) <= 0.05 * n


def test_quantiles_are_group_amounts_at_the_right_rank(spark, odd):
    claims = read_table(spark, odd, "claims")
    q = metrics.approx_amount_quantiles(claims).collect()
    rows = eligible(claims, Study()).where(F.col("amount").isNotNull()).select("report_year", "rule_code", "amount")
    groups = {}
    for y, r, a in rows.collect():
        groups.setdefault((y, r), []).append(a)
    assert len(q) == len(groups)
    for row in q:
        vals = sorted(groups[(row["report_year"], row["rule_code"])])
        assert row["amounts"] == len(vals)
        for target, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            # The smallest amount of the group whose share at or below reaches q.
            want = next(x for x in vals if sum(1 for y in vals if y <= x) >= target * len(vals) - 1e-9)
            assert v == want


def test_heavy_hitters_bounds(spark, sf001):
    claims = read_table(spark, sf001, "claims")
    got = {(r[0], r[1]): r[2] for r in metrics.approx_top_activities(claims).collect()}
    e = eligible(claims, Study())
    per = e.groupBy("report_year", "activity_code").count().collect()
    totals = {r[0]: r[1] for r in e.groupBy("report_year").count().collect()}
    for y, code, n in per:
        if code is None:
            continue
        share = n / totals[y]
        if share >= 0.012:
            assert (y, code) in got
        if share < 0.008:
            assert (y, code) not in got
        if (y, code) in got:
            assert abs(got[(y, code)] - n) <= 0.002 * totals[y]
    assert not math.isnan(len(got))
