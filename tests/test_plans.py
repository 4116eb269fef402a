"""Physical plans: equi-joins only, no Python evaluation, filters at the scan."""

import pytest

from actuaria.operators import classify, metrics, quality, sampling, summary
from actuaria.plans import study as st
from actuaria.sources.tables import read_table
from actuaria.study import STUDY_YEARS, Study

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return {t: read_table(spark, sf001, t) for t in ("claims", "claims_raw", "crosswalk")}


def test_one_version_join_is_an_equi_join(tables):
    plan = _plan(classify.classify_one_version(tables["claims_raw"], tables["crosswalk"], 2022, "code_202202"))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("build", [
    lambda t: st.sample_study(t["claims"], Study(n=100)),
    lambda t: st.full_history_summary(t["claims"], Study(n=100)),
    lambda t: sampling.sample_full_history(t["claims"], 100, "42", STUDY_YEARS),
    lambda t: st.classified_study(t["claims_raw"], t["crosswalk"], Study(n=100)),
    lambda t: summary.population_summary(t["claims"]),
    lambda t: summary.unclassified_audit(t["claims"]),
    lambda t: metrics.top_cost_persons(t["claims"]),
    lambda t: metrics.approx_amount_quantiles(t["claims"]),
    lambda t: quality.amount_outliers(t["claims"]),
    lambda t: quality.claims_profile(t["claims"]),
    lambda t: classify.stale_version_codes(t["claims_raw"], t["crosswalk"]),
    lambda t: classify.claims_rule_mismatch(t["claims"], t["crosswalk"]),
])
def test_plans_stay_in_the_jvm_without_nested_loops(tables, build):
    plan = _plan(build(tables))
    for node in PYTHON_NODES:
        assert node not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_full_history_does_not_shuffle_claims_by_person(tables):
    plan = _plan(sampling.sample_full_history(tables["claims"], 100, "42", STUDY_YEARS))
    assert "LeftSemi" not in plan and "SortMergeJoin" not in plan


def test_service_year_filter_reaches_the_scan(tables):
    plan = _plan(classify.classify_any_version(tables["claims_raw"], tables["crosswalk"]))
    assert "GreaterThanOrEqual(service_date" in plan and "LessThan(service_date" in plan


def test_only_rows_of_drawn_people_are_shuffled_with_their_texts(tables):
    plan = _plan(sampling.sample_one_record(tables["claims"], Study(n=100)))
    # Nodes are listed from the result down: the rows meet the draw's cutoffs below
    # the aggregate that carries their descriptions to other tasks.
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    first = plan.index(shuffles[0])
    assert plan.index("BroadcastHashJoin") > first
    before_cutoffs = plan[plan.index("BroadcastExchange"):]
    assert "activity_desc" not in before_cutoffs
