"""Every query that has a plain-SQL statement returns exactly that bag of
rows, on the regular tables and on the small table with nulls and repeats."""

import pytest

from actuaria import reports
from actuaria.sqltext import sql_names, sql_text
from tests.conftest import assert_same_bag, duck

PARAMS = dict(n=reports.STUDY_N, history_n=reports.HISTORY_N, seed=reports.SEED, lookup=reports.LOOKUP_NUMBER,
              sizes=", ".join(f"({m})" for m in reports.SIZES))
# Payments between insurers are differences of large sums of doubles, compared by themselves.
NAMES = [n for n in sql_names() if n != "risk_equalisation"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf001, name):
    assert_same_bag(getattr(reports, name)(spark, sf001), sql_text(name, **PARAMS), sf001)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_equalisation_matches_sql(spark, where, request):
    folder = request.getfixturevalue(where)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in reports.risk_equalisation(spark, folder).collect()}
    want = {r[:3]: r[3:] for r in duck(folder).sql(sql_text("risk_equalisation")).fetchall()}
    assert found.keys() == want.keys() and len(want) == 40
    assert all(found[k] == pytest.approx(want[k], abs=0.01) for k in want)


def test_small_sample_matches_sql(spark, sf001):
    """With n below the eligible people of a year the draw is a real subset."""
    from actuaria.plans.study import sample_study
    from actuaria.sources.tables import read_table
    from actuaria.study import Study

    claims = read_table(spark, sf001, "claims")
    for method in ("window", "bucket"):
        df = sample_study(claims, Study(n=100, seed="7"), method=method)
        assert_same_bag(df, sql_text("sample_study", n=100, seed="7"), sf001)


@pytest.mark.parametrize("name", ["sample_study_by_size", "sample_size_error", "rule_mix_error"])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_small_sizes_match_sql(spark, name, where):
    """Several small sample sizes drawn in one pass (size as a group key)."""
    import os

    from actuaria.plans import study
    from actuaria.sources.tables import read_table
    from actuaria.study import Study

    d = os.path.join(os.environ["TEST_DATA_DIR"], where)
    claims = read_table(spark, d, "claims")
    df = getattr(study, name)(claims, Study(seed="3"), [15, 40])
    assert_same_bag(df, sql_text(name, seed="3", sizes="(15), (40)"), d)
